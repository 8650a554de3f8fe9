"""Helpers that prevent Spark from evaluating an expensive expression more than once."""


def let(name: str, value: str, body: str) -> str:
    """Evaluate `value` once, bind it to `name`, and evaluate `body` with that binding."""
    return f"transform(array({value}), {name} -> {body})[0]"


def once(value: str) -> str:
    """Wrap a select expression so the optimizer does not inline it into downstream filters and projections."""
    return f"explode(array({value}))"
