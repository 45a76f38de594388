"""Plain, slow statements of what the corpus jobs return, one document at a time."""

from __future__ import annotations

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import xxhash

AZ = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(AZ))


def url_verdict(url, rules):
    host = path = ""
    if url and "://" in url:
        rest = url.split("://", 1)[1]
        host = re.match(r"[^/?#]*", rest)[0].translate(AZ)
        path = re.match(r"[^?#]*", rest[len(host):])[0]
    fits = []
    for rule, verdict in rules:
        h, slash, p = rule.partition("/")
        if host and ("." + host).endswith("." + h) and path.startswith(slash + p):
            fits.append((-len(rule), rule, verdict))
    return host, path, min(fits)[1] if fits else None, min(fits)[2] if fits else None


def fingerprint(text, shingle=3):
    w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(AZ))
    if not w:
        return 0
    grams = [" ".join(w[i:i + shingle]) for i in range(len(w) - shingle + 1)] or [" ".join(w)]
    hashes = [xxhash.xxh64_intdigest(g.encode(), 42) for g in grams]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(prints, max_bits=3):
    """Smallest id reachable from each id, for {id: fingerprint}."""
    ids = sorted(prints)
    least = {i: i for i in ids}
    p = np.array([prints[i] for i in ids], np.uint64)
    seen = set()
    for k, i in enumerate(ids):
        if i in seen:
            continue
        todo, seen = [k], seen | {i}
        while todo:
            at = todo.pop()
            least[ids[at]] = i
            for j in np.flatnonzero(np.bitwise_count(p ^ p[at]) <= max_bits):
                if ids[j] not in seen:
                    seen.add(ids[j])
                    todo.append(j)
    return least


def license_row(text, phrases):
    w = words(text)
    places = [(i, label) for p, label in phrases for i in range(len(w)) if w[i:i + len(p.split())] == p.split()]
    at = [i for i, _ in places]
    return len(w), len(at), min(at, default=None), max(at, default=None), ",".join(sorted({x for _, x in places}))


def license_passages(text, templates, threshold=0.8):
    """First word, label and containment of every passage close to a template."""
    w, found = words(text), {}
    for template, label, telling in templates:
        t = template.split()
        for i in range(len(w)):
            own = set(w[i:i + len(t)])
            share = len(own & set(t)) / len(set(t))
            if w[i] in t and share >= threshold - 1e-9 and set(telling.split()) <= own:
                found[i, label] = max(share, found.get((i, label), 0))
    return sorted((i, label, share) for (i, label), share in found.items())


def repeated_bytes(texts, size=200):
    """Per text: bytes, removed bytes, removed runs and the hash of the rest."""
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i:i + size] for d in data for i in range(len(d) - size + 1))
    out = []
    for d in data:
        hit = np.zeros(len(d) + 1, bool)
        for i in range(len(d) - size + 1):
            if seen[d[i:i + size]] > 1:
                hit[i:i + size] = True
        runs = int((hit[1:] < hit[:-1]).sum())
        kept = bytes(b for b, h in zip(d, hit) if not h)
        out.append((len(d), int(hit.sum()), runs, hashlib.sha256(kept).hexdigest()))
    return out


def overlap(text, items, window=10):
    w, windows = words(text), defaultdict(set)
    for item, t in items:
        b = words(t)
        size = min(window, len(b))
        for i in range(len(b) - size + 1 if b else 0):
            windows[tuple(b[i:i + size])].add(str(item))
    hit, found = set(), set()
    for size in {len(x) for x in windows}:
        for i in range(len(w) - size + 1):
            if tuple(w[i:i + size]) in windows:
                hit.update(range(i, i + size))
                found |= windows[tuple(w[i:i + size])]
    return len(w), len(hit), len(found), hashlib.sha256(",".join(sorted(found)).encode()).hexdigest(), bool(hit)


def similar_groups(texts, shingle=5, percent=85):
    """Id, number of shingles and smallest linked id of every text, comparing all pairs."""
    sets = {}
    for i, text in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(AZ))
        sets[i] = {tuple(w[k:k + shingle]) for k in range(len(w) - shingle + 1)} or ({tuple(w)} if w else set())
    least = {i: i for i in texts}
    for i in texts:
        if least[i] == i and sets[i]:
            todo = [i]
            while todo:
                at = sets[todo.pop()]
                for j in texts:
                    if least[j] == j and j > i and 100 * len(at & sets[j]) >= percent * len(at | sets[j]) > 0:
                        least[j] = i
                        todo.append(j)
    return [(i, len(sets[i]), least[i]) for i in texts]


def infilled(doc_id, text):
    """Id, units, form, characters of prefix and middle, and the new text of a document."""
    text = text or ""
    units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    one, two, three, four = (int(digest[k:k + 8], 16) for k in (0, 8, 16, 24))
    n = len(units)
    if not text or any(m in text for m in ("<P>", "<S>", "<M>")) or three % 100 >= 50:
        return doc_id, n, "plain", None, None, text
    a, b = sorted((one % (n + 1), two % (n + 1)))
    prefix, middle, suffix = ("".join(units[i:j]) for i, j in ((0, a), (a, b), (b, n)))
    spm = four % 100 < 80
    new = f"<S>{suffix}<P>{prefix}<M>{middle}" if spm else f"<P>{prefix}<S>{suffix}<M>{middle}"
    return doc_id, n, "spm" if spm else "psm", len(prefix), len(middle), new
