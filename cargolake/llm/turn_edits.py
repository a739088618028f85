"""The cheapest edits that give a conversation legal roles, planned over runs of equal turns.

Legal is: nothing, or turns of user and assistant in alternation that begin with
user and end with assistant, after at most one system turn. A turn can be kept
(``K``, free), be given the role of user or assistant (``R``, 2) or be deleted
(``D``, 3); a turn without text can be inserted anywhere (``I``, 2). Blank and
repeated turns must be deleted; a truncated turn that stays costs 1 more. Of the
cheapest edits the ones whose letters sort first are taken.

A turn is a symbol: what its role begins with, and its fault. It acts on the
cost of the turns after it as a min-plus matrix over the four states a
conversation can be in. A run of equal turns is a power of that matrix, put
together from cached powers of two, so the costs at all run ends are found
without visiting single turns. The letters are then written from the front,
run by run, in halves that are remembered as well.
"""

from __future__ import annotations

from functools import cache, lru_cache

FINE, TRUNCATED, DUPLICATE, BLANK = range(4)
FAULTS = 4
ROLES = "sua"  # Any other role is the number after these.

# States: nothing yet, after a system turn, after a user turn, after an assistant turn.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_STATES = range(4)
#: The state after the only turn that may be inserted in a state: user, or assistant after user.
_NEXT = (_USER, _USER, _ASSISTANT, _USER)
#: The cost of the insertions that complete a conversation from each state.
_AT_END = (0, 4, 2, 0)
_KEEP, _REROLE, _DELETE, _INSERT, _STAYS_TRUNCATED = 0, 2, 3, 2, 1
_NEVER = 1 << 60
# Results for runs up to this length are remembered.
_REMEMBERED = 1 << 10

Costs = tuple[int, ...]


def symbol(role: str, fault: int) -> int:
    """The number of a role's first letter with a fault."""
    kind = ROLES.find(role[:1]) if role else -1
    return (kind if kind >= 0 else len(ROLES)) * FAULTS + fault


def kind(symbol: int) -> str:
    """The first letter of a symbol's role, ``?`` for roles that no conversation can hold."""
    return (ROLES + "?")[symbol // FAULTS]


@cache
def _moves(symbol: int, state: int) -> dict[str, tuple[int, int]]:
    """What can be done with a turn in a state: letter, cost and state after it."""
    fault = symbol % FAULTS
    moves = {"D": (_DELETE, state)}
    if fault in (FINE, TRUNCATED):
        more = _STAYS_TRUNCATED if fault == TRUNCATED else 0
        following = _NEXT[state]
        if kind(symbol) == "s" and state == _START:
            moves["K"] = (_KEEP + more, _SYSTEM)
        elif kind(symbol) == ("u" if following == _USER else "a"):
            moves["K"] = (_KEEP + more, following)
        moves["R"] = (_REROLE + more, following)
    return moves


@cache
def _power(symbol: int, exponent: int) -> tuple[Costs, ...]:
    """The cost of getting from state to state over 2 ** exponent turns, insertions before them included."""
    if exponent:
        half = _power(symbol, exponent - 1)
        return tuple(tuple(min(half[a][c] + half[c][b] for c in _STATES) for b in _STATES) for a in _STATES)
    costs = [[_NEVER] * 4 for _ in _STATES]
    for start in _STATES:
        state, inserted = start, 0
        for _ in _STATES:
            for cost, after in _moves(symbol, state).values():
                costs[start][after] = min(costs[start][after], inserted + cost)
            state, inserted = _NEXT[state], inserted + _INSERT
    return tuple(map(tuple, costs))


def _before(symbol: int, length: int, after: Costs) -> Costs:
    """The cost to the end from each state before a run, given those after it."""
    for exponent in range(length.bit_length()):
        if length >> exponent & 1:
            matrix = _power(symbol, exponent)
            after = tuple(min(matrix[a][b] + after[b] for b in _STATES) for a in _STATES)
    return after


def _one_turn(symbol: int, state: int, after: Costs) -> tuple[str, int]:
    here = _before(symbol, 1, after)
    letters = ""
    while True:
        moves = _moves(symbol, state)
        best = [c for c, (cost, to) in moves.items() if cost + after[to] == here[state]]
        if _INSERT + here[_NEXT[state]] == here[state]:
            best.append("I")
        letter = min(best)
        letters += letter
        if letter != "I":
            return letters, moves[letter][1]
        state = _NEXT[state]


def _halves(symbol: int, length: int, state: int, after: Costs) -> tuple[str, int]:
    if length == 1:
        return _one_turn(symbol, state, after)
    first = 1 << (length - 1).bit_length() - 1
    front, state = _letters(symbol, first, state, _before(symbol, length - first, after))
    back, state = _letters(symbol, length - first, state, after)
    return front + back, state


_remembered = lru_cache(1 << 14)(_halves)


def _letters(symbol: int, length: int, state: int, after: Costs) -> tuple[str, int]:
    """The letters for a run and the state after it. Only the differences between costs matter."""
    least = min(after)
    find = _remembered if length <= _REMEMBERED else _halves
    return find(symbol, length, state, tuple(cost - least for cost in after))


def cheapest_edits(runs: list[tuple[int, int]]) -> tuple[int, str]:
    """Cost and letters of the cheapest edits of a conversation given as runs (symbol, length) of length 1 or more."""
    ends = [_AT_END]
    for run, length in reversed(runs):
        ends.append(_before(run, length, ends[-1]))
    cost, state, letters = ends.pop()[_START], _START, []
    for run, length in runs:
        found, state = _letters(run, length, state, ends.pop())
        letters.append(found)
    return cost, "".join(letters) + "I" * (_AT_END[state] // _INSERT)
