"""Reports on stores, products and grooming appointments."""
