"""Jobs that wire operators to the input tables of a data folder."""
