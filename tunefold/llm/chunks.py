"""Encode texts through a cache of their space-separated chunks.

The usual split pattern of byte-level BPE always starts a new piece at a space that a visible
character follows. What stands between two such spaces is therefore encoded alike wherever it
occurs, and most chunks of a corpus recur.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

#: Chunks kept before the cache starts anew, and characters encoded at a time.
CACHE_ENTRIES, SLICE_CHARS = 200_000, 2_000_000


def slices(texts: Sequence[str]) -> Iterator[Sequence[str]]:
    """``texts`` in runs of about ``SLICE_CHARS`` characters, to bound what one step holds."""
    start, chars = 0, 0
    for at, text in enumerate(texts):
        chars += len(text)
        if chars >= SLICE_CHARS:
            yield texts[start : at + 1]
            start, chars = at + 1, 0
    if start < len(texts):
        yield texts[start:]


def chunk_encoder(
    encode: Callable[[list[str]], list[bytes]], whole: Sequence[str] = ()
) -> Callable[[Sequence[str]], list[bytes]]:
    """A function from texts to encoded ids as bytes, which calls ``encode`` for new chunks only.

    Texts with a space before white space or at their end, and those that hold a string of
    ``whole``, are encoded in one piece.
    """
    known: dict[str, bytes] = {}

    def run(texts: Sequence[str]) -> list[bytes]:
        if len(known) > CACHE_ENTRIES:
            known.clear()
        parts, new = [], set()
        for text in texts:
            # The first chunk has no space before it; a space in its key sets it apart.
            head, *rest = text.split(" ")
            rest.append(" " + head)
            unknown = set(rest).difference(known)
            if any(not x or x[0].isspace() for x in unknown - {rest[-1]}) or any(x in text for x in whole):
                parts.append(None)
            else:
                new |= unknown
                parts.append(rest)
        fresh = list(new)
        plain = [x[1:] if x[0] == " " else " " + x for x in fresh]
        known.update(zip(fresh, encode(plain)))
        odd = iter(encode([t for t, p in zip(texts, parts) if p is None]))
        return [next(odd) if p is None else b"".join([known[p[-1]], *map(known.__getitem__, p[:-1])]) for p in parts]

    return run
