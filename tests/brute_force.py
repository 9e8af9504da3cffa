"""Brute-force reference implementations used to verify the operators."""

import math
import re
from fnmatch import fnmatchcase

import regex


def terms(text):
    return regex.findall(r"\P{White_Space}+", text or "")


def parse_csv_rows(content):
    """Parse CSV content into rows, one character at a time. Return None if the quoting is malformed."""
    rest, rows = content.removeprefix("\ufeff"), []
    while rest:
        if rest.startswith(("\n", "\r\n")):
            rest = rest.partition("\n")[2]
            continue
        row = []
        while True:
            field = ""
            if rest.startswith('"'):
                rest = rest[1:]
                while not rest.startswith('"') or rest.startswith('""'):
                    if not rest:
                        return None
                    field = field + rest[0]
                    rest = rest[2 if rest[0] == '"' else 1 :]
                rest = rest[1:]
                if rest and not rest.startswith((",", "\n", "\r\n")):
                    return None
            while rest and not rest.startswith((",", "\n", "\r\n")):
                field, rest = field + rest[0], rest[1:]
            row.append(field)
            if not rest.startswith(","):
                break
            rest = rest[1:]
        rows.append(row)
    return rows


def holds(selection, point):
    def all_finite(*values):
        return all(value is not None and math.isfinite(value) for value in values)

    x = point.get("x")
    y = point.get("y")
    box = selection.get("box")
    polygon = selection.get("polygon")
    if selection["plot_id"] != point["plot_id"]:
        return False
    if selection["kind"] == "pick":
        return point["pos"] in (selection.get("indices") or [])
    if selection["kind"] == "box" and box and all_finite(x, y, *box):
        return min(box[0], box[2]) <= x <= max(box[0], box[2]) and min(
            box[1], box[3]
        ) <= y <= max(box[1], box[3])
    if selection["kind"] == "lasso" and all_finite(x, y) and len(polygon or []) >= 3:
        if all(vertex and all_finite(*vertex) for vertex in polygon):
            edges = zip(polygon, polygon[1:] + polygon[:1])
            crossings = [
                (ay > y) != (by > y) and x < (bx - ax) * (y - ay) / (by - ay) + ax
                for (ax, ay), (bx, by) in edges
            ]
            return sum(crossings) % 2 == 1
    return False


def find_warehouse(launch, warehouses):
    glob = launch.get("warehouse_glob")
    normalize_case = str if launch.get("ignore_case") is False else str.lower
    matches = [
        warehouse
        for warehouse in warehouses
        if glob is not None
        and warehouse["workspace_id"] == launch.get("workspace_id")
        and (
            launch.get("serverless_only") is False
            or warehouse.get("serverless") is not False
        )
        and fnmatchcase(normalize_case(warehouse["name"]), normalize_case(glob))
    ]
    return min(matches, key=lambda warehouse: warehouse["list_pos"], default={})


def rebase_html(html, base_path):
    base = (base_path or "").rstrip("/")
    rewritten_urls = []

    def rewrite_url(match):
        url = match[3]
        if (
            not base
            or not re.match("/(?!/)", url)
            or url == base
            or url.startswith(base + "/")
        ):
            return match[0]
        rewritten_urls.append(url)
        return match[1] + match[2] + base + url + match[2]

    rebased_html = re.sub(
        r"""(?ais)((?<=\s)(?:href|src|action)\s*=\s*)(["'])(.*?)\2""", rewrite_url, html
    )
    return {"html": rebased_html, "n_rewritten": len(rewritten_urls)}


def chunk_text(text, count_tokens, size=512, overlap=100):
    def total_tokens(lines):
        return sum(count_tokens(lines)) + len(lines) - 1

    chunks, current = [], []
    for line in filter(terms, (text or "").split("\n")):
        if current and total_tokens([*current, line]) > size:
            chunks.append(current)
            suffixes = [current[start:] for start in range(len(current))]
            current = next(
                (
                    s
                    for s in suffixes
                    if total_tokens(s) <= overlap and total_tokens([*s, line]) <= size
                ),
                [],
            )
        current = [*current, line]
    return [
        ("\n".join(chunk), total_tokens(chunk)) for chunk in [*chunks, current] if chunk
    ]


def rank_top_k(scores, k):
    """Return the top ``k`` ``(id, score)`` pairs from ``{id: score}``."""
    return sorted(scores.items(), key=lambda hit: (-round(hit[1], 6), hit[0]))[:k]


def bm25(query, texts, k=5):
    corpus = {passage_id: terms(text) for passage_id, text in texts.items()}
    scores = {}
    total_terms = sum(map(len, corpus.values()))
    for term in terms(query):
        matching_ids = [
            passage_id
            for passage_id, passage_terms in corpus.items()
            if term in passage_terms
        ]
        for passage_id in matching_ids:
            tf = corpus[passage_id].count(term)
            length_ratio = len(corpus[passage_id]) * len(corpus) / total_terms
            idf = math.log(
                1 + (len(corpus) - len(matching_ids) + 0.5) / (len(matching_ids) + 0.5)
            )
            scores[passage_id] = scores.get(passage_id, 0) + idf * tf * 2.5 / (
                tf + 1.5 * (0.25 + 0.75 * length_ratio)
            )
    return rank_top_k(scores, k)


def is_valid_vector(vector, dimensions):
    return (
        vector is not None
        and len(vector) == dimensions
        and all(v is not None and math.isfinite(v) for v in vector)
    )


def cosine_similarity(a, b):
    norms = math.hypot(*a) * math.hypot(*b)
    return math.sumprod(a, b) / norms if norms else 0.0


def nearest_neighbours(vector, vectors, dimensions, k=20):
    if not is_valid_vector(vector, dimensions):
        return []
    return rank_top_k(
        {
            key: cosine_similarity(vector, other)
            for key, other in vectors.items()
            if is_valid_vector(other, dimensions)
        },
        k,
    )


def select_diverse(candidates, vectors, k=5):
    selected = candidates[:1]
    remaining = dict(candidates[1:])
    while remaining and len(selected) < k:
        mmr_scores = {
            key: 0.5 * score
            - 0.5
            * max(
                cosine_similarity(vectors[key], vectors[other]) for other, _ in selected
            )
            for key, score in remaining.items()
        }
        best_id = rank_top_k(mmr_scores, 1)[0][0]
        selected.append((best_id, remaining.pop(best_id)))
    return selected


def context_ids(text, vector, texts, vectors, dimensions):
    """Return the ids of a question's context passages, in prompt order."""
    rankings = [
        select_diverse(nearest_neighbours(vector, vectors, dimensions), vectors),
        bm25(text, texts),
    ]
    merged = [
        hits[rank][0] for rank in range(5) for hits in rankings if rank < len(hits)
    ]

    def is_duplicate(a, b):
        both_valid = is_valid_vector(vectors[a], dimensions) and is_valid_vector(
            vectors[b], dimensions
        )
        return a == b or (
            both_valid and cosine_similarity(vectors[a], vectors[b]) > 0.95
        )

    deduped = [
        key
        for i, key in enumerate(merged)
        if not any(is_duplicate(key, earlier) for earlier in merged[:i])
    ]
    n = len(deduped)
    return [
        deduped[r - 1]
        for r in sorted(
            range(1, n + 1), key=lambda r: r if (n - r) % 2 == 0 else 2 * n + 1 - r
        )
    ]
