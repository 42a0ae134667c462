"""Pipeline jobs: the eight stages, table maintenance, ad-hoc research and publishing."""
