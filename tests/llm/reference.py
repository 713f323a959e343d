"""Plain one-machine versions of the corpus operators, for small made-up texts."""

import re
from collections import Counter

import numpy as np
import xxhash

SPACE = "[\x20\x09-\x0D]+"


def lower_ascii(text):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in text)


def fingerprint(text, n=3):
    words = [w for w in re.split(SPACE, lower_ascii(text or "")) if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(ids, linked):
    """The smallest id reachable from each one, by spreading labels until nothing changes."""
    label = dict(zip(ids, ids))
    pairs = [(a, b) for a in ids for b in ids if a < b and linked(a, b)]
    changed = True
    while changed:
        changed = False
        for a, b in pairs:
            low = min(label[a], label[b])
            if label[a] != low or label[b] != low:
                label[a] = label[b] = low
                changed = True
    return label


def measures(text):
    text = text or ""
    words = [w for w in re.split(SPACE, text) if w]
    lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    seen = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def cut_lines(docs, least):
    """Lines of each document that lie in a run of ``least`` words which also starts earlier in the corpus."""
    first, cut = {}, {d: set() for d, _ in docs}
    for d, text in docs:
        lines = text.split("\n")
        words = [len([w for w in x.split(" ") if w]) for x in lines]
        for i in range(len(lines)):
            for j in range(i + 1, len(lines) + 1):
                if sum(words[i:j]) >= least:
                    run = tuple(lines[i:j])
                    if first.setdefault(run, (d, i)) != (d, i):
                        cut[d].update(range(i, j))
    return cut


def cosine(a, b):
    return float(np.dot(a, b) / np.linalg.norm(a) / np.linalg.norm(b))
