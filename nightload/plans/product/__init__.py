"""The product summary, which maps every live product to its plan."""
