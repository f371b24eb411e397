"""Pipeline jobs and the named reports built on the operators."""
