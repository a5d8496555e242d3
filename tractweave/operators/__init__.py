"""Generic DataFrame operators, independent of the census, business and crime domains."""
