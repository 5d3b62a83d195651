"""DataFrame -> DataFrame operators.  Column names are arguments; layouts and
synonym lists are configuration passed in by the caller."""
