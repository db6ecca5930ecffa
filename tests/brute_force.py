"""Row-by-row Python reference implementations of the rules that can't be expressed in SQL."""

import json
import re
import unicodedata
import zlib
from datetime import UTC, datetime, time, timedelta
from decimal import Decimal
from email.utils import parsedate_to_datetime
from functools import cache
from html.parser import HTMLParser
from xml.dom import minidom
from xml.parsers.expat import ExpatError
from zoneinfo import ZoneInfo

import numpy as np
import regex

from tests.support import collect_by_key

MAX_CORE_SCORES = {
    "insolvencia": 100,
    "reestruturacao": 100,
    "desinvestimento": 84,
    "ma": 84,
}
TENTATIVE_KEYWORDS = {
    "previa",
    "trimestral",
    "entrevista",
    "quer",
    "planeja",
    "busca",
    "estuda",
}
UNIT_MULTIPLIERS = {"": 1, "mil": 10**3, "mi": 10**6, "bi": 10**9}


def words(text):
    return regex.findall(r"[\p{L}\p{N}]+", (text or "").lower())


def is_blocked(*texts):
    normalized = regex.sub(
        r"\p{M}", "", unicodedata.normalize("NFD", " ".join(filter(None, texts)))
    )
    return bool({"filme", "cinema", "hollywood", "museu"} & set(words(normalized)))


def parse_feed_date(text):
    for parse in (parsedate_to_datetime, datetime.fromisoformat):
        try:
            timestamp = parse(text or "")
        except ValueError:
            continue
        return timestamp.astimezone(UTC) if timestamp.tzinfo else None
    return None


def _find_children(node, name):
    return [child for child in node.childNodes if child.nodeName == name]


def _get_child_text(item, name):
    texts = [
        "".join(part.data for part in child.childNodes)
        for child in _find_children(item, name)
    ]
    return (texts[0].strip(" \t\r\n") or None) if texts else None


def parse_payload_items(payload):
    """Return the RSS items in a payload, or None if the fetch failed or the payload is not valid RSS."""
    try:
        root = minidom.parseString(payload["feed_xml"] or "").documentElement
    except ExpatError:
        return None
    if payload["http_status"] != 200 or root.tagName != "rss":
        return None
    items = []
    for item_no, item in enumerate(
        _find_children(_find_children(root, "channel")[0], "item"), start=1
    ):
        images = [
            e
            for e in _find_children(item, "enclosure")
            if e.getAttribute("type").startswith("image/")
        ]
        images += _find_children(item, "media:content")
        items.append(
            {
                name: payload[name]
                for name in ("payload_id", "source_name", "fetched_at")
            }
            | {
                name: _get_child_text(item, name)
                for name in ("title", "link", "description")
            }
            | {
                "item_no": item_no,
                "pub_date": _get_child_text(item, "pubDate"),
                "content": _get_child_text(item, "content:encoded"),
            }
            | {"image_url": images[0].getAttribute("url") if images else None}
        )
    return items


def feed_items(payloads):
    """Deduplicate the payloads and return all their items in fetch order."""
    unique_payloads = {
        (payload["fetched_at"], payload["payload_id"]): payload for payload in payloads
    }
    return [
        item
        for key in sorted(unique_payloads)
        for item in parse_payload_items(unique_payloads[key]) or []
    ]


def expected_ingested_articles(payloads, registry, pool):
    active_sources = {row["source_name"] for row in registry if row["rss_active"]}
    seen_urls = {None, *(row["source_url"] for row in pool)}
    for item in feed_items(payloads):
        if item["source_name"] in active_sources and item["link"] not in seen_urls:
            seen_urls.add(item["link"])
            blocked = is_blocked(item["title"], item["description"])
            yield {
                "source_url": item["link"],
                "source_name": item["source_name"],
                "headline_original": item["title"],
                "published_source_at": parse_feed_date(item["pub_date"]),
                "collected_at": item["fetched_at"],
                "status": "rejected" if blocked else "triagem_llm",
                "qa_flags": "rejected_keyword" if blocked else "",
            }


class _PageEventParser(HTMLParser):
    def __init__(self, html):
        super().__init__()
        self.events, self.images = [], []
        self.feed(html)
        self.close()

    def handle_starttag(self, tag, attrs):
        self.events.append(("open", tag))
        if tag == "meta" and dict(attrs).get("property") == "og:image":
            self.images.append(dict(attrs).get("content", "").strip())

    def handle_endtag(self, tag):
        self.events.append(("close", tag))

    def handle_data(self, data):
        if self.cdata_elem not in ("script", "style"):
            self.events.append(("text", data))


def extract_pages(pages):
    valid_pages = [
        page
        for page in pages
        if page["http_status"] == 200 and page["html"] is not None
    ]
    latest_pages = {
        page["news_id"]: page
        for page in sorted(valid_pages, key=lambda p: (p["fetched_at"], p["fetch_id"]))
    }
    for news_id, page in latest_pages.items():
        parser = _PageEventParser(page["html"])
        events = parser.events
        if tag := next(
            (tag for tag in ("article", "body") if ("open", tag) in events), None
        ):
            events = [*events[events.index(("open", tag)) :], ("close", tag)]
            events = events[: events.index(("close", tag))]
        text = " ".join(
            "".join(value if kind == "text" else " " for kind, value in events).split()
        )
        image_url = parser.images[0] if parser.images else None
        yield {
            "news_id": news_id,
            "fetch_id": page["fetch_id"],
            "image_url": image_url or None,
            "body_text": text or None,
        }


@cache
def trigrams(headline):
    return frozenset(
        f"  {word} "[i : i + 3]
        for word in words(headline)
        for i in range(len(word) + 1)
    )


def headline_similarity(a, b):
    return len(trigrams(a) & trigrams(b)) / max(len(trigrams(a) | trigrams(b)), 1)


def usable(embedding, dimensions=1536):
    vector = np.array(embedding or [], dtype=float)
    return (
        vector
        if len(vector) == dimensions and np.isfinite(vector).all() and vector.any()
        else None
    )


def cosine_similarity(a, b):
    return None if a is None or b is None else float(a @ b / np.sqrt((a @ a) * (b @ b)))


def compute_similarities(a, b):
    """Return the cosine similarity (-1 if either vector is None) and headline similarity of two rows."""
    sim = cosine_similarity(a["vector"], b["vector"])
    return -1 if sim is None else sim, headline_similarity(a["headline"], b["headline"])


def is_high_confidence_match(a, b, sim_high=0.80, trgm_high=0.55):
    sim, trgm = compute_similarities(a, b)
    return sim >= sim_high or trgm >= trgm_high


def find_best_match(row, history, sim_high=0.80, sim_low=0.62, trgm_high=0.55):
    """Return the confidence zone and ID of the row's best match among the publications in ``history``."""
    scored = [
        (*compute_similarities(row, other), other["news_id"]) for other in history
    ]
    candidates = [
        (sim, trgm, match_id)
        for sim, trgm, match_id in scored
        if sim >= sim_low or trgm >= trgm_high
    ]
    if not candidates:
        return "none", None
    sim, trgm, match_id = min(
        candidates, key=lambda match: (-round(max(match[:2]), 9), match[2])
    )
    return "high" if sim >= sim_high or trgm >= trgm_high else "gray", match_id


def build_approved_batch(pool, embeddings):
    embeddings_by_id = collect_by_key(embeddings, "news_id", "embedding")
    batch = [
        row | {"embedding": embeddings_by_id.get(row["news_id"])}
        for row in pool
        if row["status"] == "approved"
    ]
    return [
        row | {"vector": usable(row["embedding"]), "headline": row["headline_original"]}
        for row in batch
    ]


def find_canonical_ids(batch, *thresholds):
    """Map each article ID to the ID of the canonical article it duplicates, or None if it is itself canonical."""
    canonical_rows, canonical_ids = [], {}
    for row in sorted(
        batch,
        key=lambda row: (-row["relevance_score"], row["created_at"], row["news_id"]),
    ):
        matches = (
            other["news_id"]
            for other in canonical_rows
            if is_high_confidence_match(row, other, *thresholds)
        )
        canonical_ids[row["news_id"]] = next(matches, None)
        if canonical_ids[row["news_id"]] is None:
            canonical_rows.append(row)
    return canonical_ids


def get_publishing_slot(timestamp):
    tz = ZoneInfo("America/Sao_Paulo")
    days = (
        timestamp.astimezone(tz).date() + timedelta(days=offset) for offset in range(5)
    )
    slots = (datetime.combine(day, time(7), tz) for day in days if day.weekday() < 5)
    return next(slot for slot in slots if slot >= timestamp).astimezone(UTC)


def _get_llm_cleared_ids(replies):
    sorted_replies = sorted(
        replies, key=lambda row: (row["replied_at"], row["reply_id"])
    )
    for news_id, text in {
        row["news_id"]: row["reply_text"]
        for row in sorted_replies
        if row["task"] == "dedup"
    }.items():
        try:
            if json.loads(text)["mesmo_evento"] is False:
                yield news_id
        except (ValueError, TypeError, KeyError):
            continue


def expected_publishing_decisions(
    batch, published, replies, registry, now=None, review_fn=None
):
    """Yield the expected outcomes of a single run at ``now``, or of every slot in order if ``now`` is None.

    If given, ``review_fn`` replaces the stored LLM verdicts. It receives each checked article, its zone and its
    best match, and returns whether a gray-zone match is cleared as not a duplicate.
    """
    tiers = collect_by_key(registry, "source_name", "tier")
    cleared_ids = set(_get_llm_cleared_ids(replies))
    publications = {
        row["news_id"]: row | {"vector": usable(row["embedding"])} for row in published
    }
    slots = {
        row["news_id"]: now or get_publishing_slot(row["created_at"]) for row in batch
    }

    def ranking_key(row):
        tier = tiers.get(row["source_name"]) or Decimal("0.4")
        return -row["relevance_score"], -tier, row["created_at"], row["news_id"]

    def find_published_duplicate(row, history):
        zone, match_id = find_best_match(row, history)
        is_cleared = (
            review_fn(row, zone, history_by_id.get(match_id))
            if review_fn
            else row["news_id"] in cleared_ids
        )
        return None if zone == "gray" and is_cleared else match_id

    for slot in sorted(set(slots.values())):
        rows = [row for row in batch if slots[row["news_id"]] == slot]
        history = [
            row
            for row in publications.values()
            if row["publication_status"] == "published"
            and row["embedding"] is not None
            and row["published_at"] >= slot - timedelta(days=5)
            and (now or row["published_at"] <= slot)
        ]
        canonical_ids, open_ranks, history_by_id = (
            find_canonical_ids(rows),
            iter((1, 2, 3)),
            collect_by_key(history, "news_id"),
        )
        for row in sorted(rows, key=ranking_key):
            duplicate_id = rank = None
            if canonical_ids[row["news_id"]]:
                outcome = "batch_duplicate"
            elif duplicate_id := find_published_duplicate(row, history):
                outcome = "known_duplicate"
            elif row["relevance_score"] < 80:
                outcome = "below_gate"
            elif rank := next(open_ranks, None):
                outcome = "published"
                publications[row["news_id"]] = row | {
                    "publication_status": "published",
                    "published_at": slot,
                }
            else:
                outcome = "not_top"
            yield {
                "news_id": row["news_id"],
                "slot": slot,
                "outcome": outcome,
                "place": rank,
                "dup_news_id": duplicate_id,
            }


def embed_by_word_length(headline, summary):
    vector = [0.0] * 1536
    for word in set(
        regex.findall(
            r"[\p{L}\p{N}]+", f"{headline or ''} {(summary or '')[:700]}".lower()
        )
    ):
        vector[zlib.crc32(word.encode()) % 1536] += len(word)
    return vector


def backfill_embeddings(pool, embeddings):
    """Yield each approved article's embedding and ``origin``, computing it from the text if no valid one is stored."""
    stored = {
        row["news_id"]: row["embedding"]
        for row in embeddings
        if usable(row["embedding"]) is not None
    }
    for row in pool:
        if row["status"] == "approved":
            news_id = row["news_id"]
            computed = embed_by_word_length(
                row["headline_original"], row["summary_original"]
            )
            origin = (
                "stored"
                if news_id in stored
                else "embedded" if any(computed) else "none"
            )
            yield {
                "news_id": news_id,
                "origin": origin,
                "embedding": stored.get(news_id, computed if any(computed) else None),
            }


def build_lenient_audit(request):
    normalized = "".join(
        c
        for c in unicodedata.normalize("NFD", request.lower())
        if not unicodedata.combining(c)
    )
    amount_matches = re.findall(
        r"r\$\s*(\d+(?:\.\d{3})*(?:,\d+)?)\s*(?:(mil)\b|([mb]i)(?:lhao|lhoes)?\b)?",
        normalized,
    )
    amounts = [
        Decimal(number.replace(".", "").replace(",", ".")) * UNIT_MULTIPLIERS[a + b]
        for number, a, b in amount_matches
    ]
    category = request.rsplit(": ", 1)[1]
    return {
        "relevante_confirmado": True,
        "categoria_correta": category,
        "score_core": (
            40
            if TENTATIVE_KEYWORDS & set(words(request))
            else MAX_CORE_SCORES.get(category, 59)
        ),
        "score_materialidade": (29, 59, 84, 100)[
            sum(max(amounts, default=0) >= 10**power for power in (7, 8, 9))
        ],
    }
