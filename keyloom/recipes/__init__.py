"""Short example jobs that each demonstrate one feature. Use them as templates for your own."""
