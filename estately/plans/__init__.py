"""Jobs: compositions of operators over the named tables of a data folder."""
