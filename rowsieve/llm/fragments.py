"""A monoid for merging the token alignments of adjacent byte ranges.

A *cut* is an offset where both tokenizers have a token boundary, and a *group* is the tokens
between two cuts. A range rarely starts or ends on a cut, so its first and last tokens belong to
incomplete groups. Ids are serialized as bytes; the last id of a complete group has the
`GROUP_END_FLAG` bit set.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from rowsieve.llm.arrays import ID_DTYPE

GROUP_END_FLAG = np.uint32(1 << 31)


def _mark_group_end(ids: bytes) -> bytes:
    return ids and ids[:-1] + bytes([ids[-1] | int(GROUP_END_FLAG >> 24)])


class Fragment(NamedTuple):
    """The tokens from one tokenizer that end in a byte range. `Fragment()` is the identity element.

    `prefix` holds the tokens up to the first cut, `groups` those between the first and last cuts,
    and `suffix` the rest. If the range has no cut, `groups` is None and all tokens are in `prefix`.
    """

    prefix: bytes = b""
    groups: bytes | None = None
    suffix: bytes = b""

    @classmethod
    def of(cls, ids: np.ndarray, ends_at_cut: np.ndarray) -> Fragment:
        cuts = np.flatnonzero(ends_at_cut) + 1
        if not len(cuts):
            return cls(ids.tobytes())
        inner = slice(cuts[0], cuts[-1])
        groups = (ids[inner] | ends_at_cut[inner] * GROUP_END_FLAG).astype(
            ID_DTYPE, copy=False
        )
        return cls(
            ids[: cuts[0]].tobytes(), groups.tobytes(), ids[cuts[-1] :].tobytes()
        )

    def then(self, other: Fragment) -> Fragment:
        """Merge this fragment with that of the next range. The operation is associative."""
        if self.groups is None:
            return other._replace(prefix=self.prefix + other.prefix)
        if other.groups is None:
            return self._replace(suffix=self.suffix + other.prefix)
        groups = (
            self.groups + _mark_group_end(self.suffix + other.prefix) + other.groups
        )
        return self._replace(groups=groups, suffix=other.suffix)

    def finish(self) -> bytes:
        """Return all groups, assuming the range is a full text and so starts and ends on a cut."""
        return _mark_group_end(self.prefix) + (self.groups or b"")
