"""Brute-force replay of the paging rules over landed response pages, one request at a time.

This is the slow, obviously-correct reading of the rules that the Spark plans must agree
with: pages are visited in order from 0 exactly as a client would fetch them.
"""

from __future__ import annotations

import json
from collections import defaultdict

import pandas as pd

SEARCH = ("artists", "albums", "tracks", "playlists")
FANOUT = ("artist_albums", "album_tracks")


def _parse(body):
    if body is None:
        return None
    try:
        doc = json.loads(body)
    except ValueError:
        return None
    return doc if isinstance(doc, dict) else None


def latest_pages(responses: pd.DataFrame) -> dict:
    pages = {}
    for r in responses.sort_values("response_id").itertuples(index=False):
        if r.page_no is None or pd.isna(r.page_no) or r.page_no < 0:
            continue
        pages[(r.resource, r.request_id, int(r.page_no))] = r
    by_request = defaultdict(dict)
    for (res, req, no), r in pages.items():
        by_request[(res, req)][no] = r
    return by_request


def replay(responses: pd.DataFrame, max_pages: int = 10):
    """Yield (resource, request_id, parent_id, page_no, item_no, item_dict, failed_request)."""
    out = []
    failed = {}
    for (res, req), pages in latest_pages(responses).items():
        if res not in SEARCH and res not in FANOUT:
            continue
        kept = []
        fail = False
        no = 0
        while True:
            if res in SEARCH and no >= max_pages:
                break
            page = pages.get(no)
            if page is None:
                break
            doc = _parse(page.body)
            if page.status != 200 or doc is None:
                fail = True
                break
            wrapper = doc.get(res, doc) if res in SEARCH else doc
            items = wrapper.get("items") if isinstance(wrapper, dict) else None
            if not items:
                break
            kept.append((no, page.parent_id, items))
            if not wrapper.get("next"):
                break
            no += 1
        failed[(res, req)] = (fail, pages[min(pages)].parent_id if pages else None)
        if fail and res in SEARCH:
            continue
        for no, parent, items in kept:
            for i, item in enumerate(items):
                if item:
                    out.append((res, req, parent, no, i, item))
    return out, failed
