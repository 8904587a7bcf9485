"""Small helpers for comparing DataFrame results in tests."""


def rows(df, *cols):
    """The rows of ``df`` as tuples of ``cols`` (all columns by default), in a stable order."""
    cols = cols or df.columns
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=repr)
