"""Plain-Python statements of what the jobs compute, for small inputs."""

from collections import Counter, defaultdict


def merged(rows):
    bags = defaultdict(list)
    for _, u, fs in rows:
        bags[u].extend(fs)
    return bags


def own_sets(rows):
    own = defaultdict(set)
    for _, u, fs in rows:
        own[u].update(fs)
    return own


def co_friend_pairs(rows):
    out = Counter()
    for o, bag in merged(rows).items():
        for i, x in enumerate(bag):
            for j, y in enumerate(bag):
                if i != j and x != y:
                    out[(o, x, y)] += 1
    return out


def scores(rows):
    counts = Counter()
    for (_, x, y), n in co_friend_pairs(rows).items():
        counts[(x, y)] += n
    own = own_sets(rows)
    return {k: n for k, n in counts.items() if k[1] not in own.get(k[0], set())}


def ranked(score_map):
    by_user = defaultdict(list)
    for (u, c), n in score_map.items():
        by_user[u].append((-n, c))
    return {u: [c for _, c in sorted(v)] for u, v in by_user.items()}


def recommend(rows):
    return ranked(scores(rows))


def keep_empty(rows):
    counts = Counter()
    for _, _, fs in rows:
        for i in range(len(fs)):
            for j in range(i + 1, len(fs)):
                if fs[i] != fs[j]:
                    counts[(fs[i], fs[j])] += 1
                    counts[(fs[j], fs[i])] += 1
    own = own_sets(rows)
    kept = {k: n for k, n in counts.items() if k[1] not in own.get(k[0], set())}
    out = {u: [] for _, u, fs in rows if fs}
    for _, _, fs in rows:
        if len(fs) >= 2:
            out.update({x: [] for x in fs if x not in out})
    out.update(ranked(kept))
    return out


def candidates(rows, targets):
    cand = defaultdict(set)
    for _, _, fs in rows:
        for t in set(fs) & targets:
            cand[t].update(c for c in fs if c != t)
    own = own_sets(rows)
    users = {u for _, u, fs in rows if fs and u in targets} | set(cand)
    return {t: sorted(cand.get(t, set()) - own.get(t, set())) for t in users}


def target_pairs(rows, targets):
    out = Counter()
    for line_id, o, fs in rows:
        for t in set(fs) & targets:
            for c in fs:
                if c != t:
                    out[(line_id, o, t, c)] += 1
    return out


def mutual_of_edges(rows):
    own = own_sets(rows)
    edges = {(u, f) for _, u, fs in rows for f in fs if u != f}
    return {(u, f): sorted(own[u] & own.get(f, set())) for u, f in edges}


def degrees(rows):
    ids = {u for _, u, _ in rows} | {f for _, _, fs in rows for f in fs}
    out = {}
    bags = merged(rows)
    for i in ids:
        lines = sum(1 for _, u, _ in rows if u == i)
        entries = len(bags.get(i, []))
        listed = sum(fs.count(i) for _, u, fs in rows if u != i)
        out[i] = (lines, entries, len(set(bags.get(i, []))), listed, entries * (entries - 1))
    return out


def mean_ages(rows, ages):
    """ages: list of (user_id, age) rows, repeats allowed."""
    by_user = defaultdict(list)
    for u, a in ages:
        by_user[u].append(a)
    joined = defaultdict(list)
    for _, u, fs in rows:
        for f in fs:
            joined[u].extend(by_user.get(f, []))
    return {u: (sum(v) / len(v), int(sum(v) / len(v)), len(v)) for u, v in joined.items() if v}
