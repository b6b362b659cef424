"""Jobs that chain operators and models, and write their artifacts to a workspace."""
