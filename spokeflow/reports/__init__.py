"""Published route reports: rides and kilometres per directed station pair."""
