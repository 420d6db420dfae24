"""K-way merge of sorted runs using a loser tree (Knuth, The Art of Computer Programming, 5.4.1)."""

from collections.abc import Iterable, Iterator, Sequence

_EXHAUSTED = (True,)


def merge(runs: Sequence[Iterable]) -> Iterator:
    """Merge ascending ``runs`` into one sorted iterator. The merge is stable: ties go to the earlier run.

    Each internal node stores the loser of its comparison. After the winner is yielded, the next item from its run is
    compared only with the losers on the path to the root, which takes one comparison per level.
    """
    iterators = [iter(run) for run in runs]
    n_runs = len(runs)

    def read_next(run: int) -> tuple:
        for item in iterators[run]:
            return False, item, run
        return _EXHAUSTED

    # Node n has children 2n and 2n + 1, and run r maps to leaf n_runs + r.
    winners = [_EXHAUSTED] * n_runs + [read_next(run) for run in range(n_runs)]
    losers = [_EXHAUSTED] * n_runs
    for node in reversed(range(1, n_runs)):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])
    winner = winners[1] if n_runs else _EXHAUSTED
    while winner is not _EXHAUSTED:
        _, item, run = winner
        yield item
        winner, node = read_next(run), n_runs + run
        while node := node // 2:
            if losers[node] < winner:
                winner, losers[node] = losers[node], winner
