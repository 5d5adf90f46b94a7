"""Generic DataFrame transformations, independent of specs and of any particular table."""
