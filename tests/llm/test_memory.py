"""What Python workers keep between tasks."""

from __future__ import annotations

import weakref

from landfall.llm.memory import batch_by_batch, keep


class Vocabulary:
    """Made up for the test: stands for something large that a step loads once."""


def test_a_step_drops_what_only_other_steps_use():
    kept = weakref.ref(keep("vocabulary", Vocabulary))

    assert list(batch_by_batch([[1], [2]], uses_kept=True)) == [[1], [2]]
    assert keep("vocabulary", Vocabulary) is kept()

    assert next(batch_by_batch([[1]])) == [1]
    assert kept() is None
