"""Jobs: each builds one result from stored tables or from sources given as paths."""
