"""Hypothesis strategies for JSON documents, batched to amortize Spark job startup time."""

from __future__ import annotations

from hypothesis import HealthCheck, Phase, settings
from hypothesis import strategies as st

few_examples = settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)

texts = st.text("aAb.~/`'\"\\,${}[] \n\r\té🙂", max_size=5)

_scalars = st.one_of(
    st.none(),
    st.booleans(),
    st.integers(-(10**30), 10**30),
    st.floats(1e-15, 1e25),
    texts,
)
_values = st.recursive(
    _scalars,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(texts, children, max_size=3),
    max_leaves=8,
)
documents = st.dictionaries(texts, _values, max_size=4)


def batches_of(elements):
    return st.lists(elements, min_size=20, max_size=40)
