"""Revenue, product and customer reports on the star schema."""
