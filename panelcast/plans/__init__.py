"""Jobs over a data folder: each builds one result from the stored tables."""
