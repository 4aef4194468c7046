"""Plain-Python statements of what the operators compute, for small inputs."""

import re
from collections import Counter

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def linked_groups(docs, size, percent):
    """{id: (set size, smallest id of the group)} by comparing all pairs."""
    sets = {}
    for i, text in docs:
        w = words(text)
        sets[i] = {tuple(w[j : j + size]) for j in range(len(w) - size + 1)} if len(w) >= size else ({tuple(w)} if w else set())
    group = {i: i for i in sets}
    changed = True
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return {i: (len(sets[i]), group[i]) for i in sets}


def without_repeated_lines(docs, minimum):
    """{id: text} after cutting every run of lines of enough words that occurred before."""
    runs = []
    for i, text in sorted(docs):
        lines = [(k, line) for k, line in enumerate(text.split("\n")) if line]
        for a in range(len(lines)):
            count = 0
            for b in range(a, len(lines)):
                count += len(WORD.findall(lines[b][1]))
                if count >= minimum:
                    runs.append((tuple(x for _, x in lines[a : b + 1]), i, lines[a][0], lines[b][0]))
    first = {}
    for content, i, a, _ in runs:
        first[content] = min(first.get(content, (i, a)), (i, a))
    cut = {}
    for content, i, a, b in runs:
        if first[content] < (i, a):
            cut.setdefault(i, set()).update(range(a, b + 1))
    return {i: "\n".join(x for k, x in enumerate(text.split("\n")) if k not in cut.get(i, ())) for i, text in docs}


def item_matches(docs, items, least):
    """(document, item) pairs where some item-sized window is similar enough in weighted shingles of up to five words."""
    weigh = lambda w, k: Counter(tuple(w[i : i + k]) for i in range(len(w) - k + 1))
    found = set()
    for i, text in docs:
        w = words(text)
        for j, item in items:
            v = words(item)
            size = min(5, len(v))
            wanted = weigh(v, size) if v else None
            for a in range(max(1, len(w) - len(v) + 1)):
                own = weigh(w[a : a + len(v)], size)
                if wanted and sum((own & wanted).values()) >= least * sum((own | wanted).values()):
                    found.add((i, j))
                    break
    return found


def quality_counts(text):
    w = WORD.findall(text or "")
    windows = Counter(tuple(w[i : i + 3]) for i in range(len(w) - 2))
    covered = {i + k for i in range(len(w) - 2) if windows[tuple(w[i : i + 3])] > 1 for k in range(3)}
    seen, repeats = set(), 0
    for line in (text or "").split("\n"):
        if WORD.search(line):
            repeats += line in seen
            seen.add(line)
    return len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), repeats, len(covered)
