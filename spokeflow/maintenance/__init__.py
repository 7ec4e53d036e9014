"""Keep stored tables up to date as trips are loaded and the station registry changes."""
