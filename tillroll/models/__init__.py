"""Warehouse models: six staging views and the marts built on them."""
