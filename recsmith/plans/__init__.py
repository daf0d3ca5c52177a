"""Jobs over a lake root: each reads the tables it needs and composes operators."""
