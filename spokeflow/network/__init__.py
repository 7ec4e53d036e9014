"""Graph algorithms on stations and routes. Iterative jobs checkpoint their state to the shared directory."""
