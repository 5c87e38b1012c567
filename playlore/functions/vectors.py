"""SQL expression builders for short vectors stored in ``array<double>`` columns."""


def vector(template: str, length: int) -> str:
    """Build SQL for an array whose k-th element is ``template`` with ``{k}`` substituted."""
    return f"array({', '.join(template.format(k=k) for k in range(length))})"


def zip_with(left: str, right: str, expression: str) -> str:
    """Build SQL that applies ``expression`` element-wise to ``x`` (left) and ``y`` (right)."""
    return f"zip_with({left}, {right}, (x, y) -> {expression})"


def dot(left: str, right: str) -> str:
    """Build SQL for the dot product of two arrays, which is null if either array is null."""
    return f"aggregate({zip_with(left, right, 'x * y')}, 0D, (total, term) -> total + term)"


def norm(column: str) -> str:
    """Build SQL for the Euclidean (L2) norm of an array."""
    return f"sqrt({dot(column, column)})"
