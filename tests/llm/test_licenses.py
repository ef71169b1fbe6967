"""Notices wherever they stand in a text and whatever texts lie beside it."""

from __future__ import annotations

import pyarrow as pa
import pytest

from pricebook.llm.licenses import NOTICES, PHRASES, _find


@pytest.mark.parametrize("notice", NOTICES)
def test_notice_in_second_text(notice):
    """With one letter changed, at the start, in the middle and at the end of a text between two others."""
    edited = notice[:2] + "q" + notice[3:]
    for text, first in ((f"{edited} some more", 0), (f"some {edited} more", 1), (f"some more {edited}", 2), (edited, 0)):
        _, matches = _find(pa.array(["other words", text, "last words"]), PHRASES, NOTICES)
        assert not matches[0] and not matches[2]
        assert (NOTICES[notice], notice, first, first + len(notice.split()) - 1, 1, False) in matches[1]
