"""Union-find over credit lists: the plain single-machine answer to the cluster query."""

from __future__ import annotations


def components(lists):
    """Map each id to the least id of its cluster; ``lists`` is an iterable of id lists."""
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for ids in lists:
        ids = [i for i in ids if i is not None]
        for i in ids:
            find(i)
        for a, b in zip(ids, ids[1:]):
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    return {x: find(x) for x in list(parent)}
