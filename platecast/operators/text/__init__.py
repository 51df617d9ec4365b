"""Text operators. Linguistic resources are supplied as lookup tables and applied with joins."""
