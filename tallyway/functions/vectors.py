"""Vector arithmetic on arrays of doubles."""


def dot_product_sql(left: str, right: str) -> str:
    """Return a SQL expression for the dot product of two arrays."""
    return f"aggregate(zip_with({left}, {right}, (l, r) -> l * r), 0d, (sum, term) -> sum + term)"
