"""Reports on stores, products, baskets and customers, computed from the staging tables."""
