"""Edit lattice for repairing a conversation's role order with a shortest-path search.

A node is the number of turns consumed and the state of the repaired conversation at that point.
A turn is encoded as two characters: its role initial and its defect code.
"""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import product

from barvault.llm.two_way_search import Node, find_shortest_path

SOUND = "-"
BLANK = "b"
DUPLICATE = "d"
TRUNCATED = "t"
DELETE, INSERT, KEEP, REROLE = "D", "I", "K", "R"
OTHER_ROLE = "?"
EDIT_COSTS = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
TRUNCATION_COST = 5

# A valid conversation is empty, or an optional system turn followed by complete exchanges.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT, FINISHED = range(5)
OPEN_STATES = (START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT)
_TRANSITIONS = {
    START: {"s": AFTER_SYSTEM, "u": AFTER_USER},
    AFTER_SYSTEM: {"u": AFTER_USER},
    AFTER_USER: {"a": AFTER_ASSISTANT},
    AFTER_ASSISTANT: {"u": AFTER_USER},
}
_ACCEPTING_STATES = (START, AFTER_ASSISTANT)
_END = ""


def expected_role(state: int) -> str:
    """Return the role to assign to a turn inserted or corrected in `state`."""
    return "assistant" if state == AFTER_USER else "user"


def find_min_cost_edits(
    turns: Sequence[str], start_state: int, end_state: int
) -> tuple[int, str] | None:
    """Return the cost and audit string of the cheapest edits to `turns` between the two states.

    Ties are broken lexicographically by audit string. Trailing insertions are allowed only when
    `end_state` is `FINISHED`, so audit strings for the same turns are prefix-free across end states.
    """
    steps = [*turns, _END] if end_state == FINISHED else turns
    outgoing = partial(_outgoing_edges, steps)
    incoming = partial(_incoming_edges, steps)
    path = find_shortest_path(
        (0, start_state), (len(steps), end_state), outgoing, incoming
    )
    return path and (path[0], "".join(path[1]))


def find_min_cost_path(block_edges: Sequence[dict]) -> list[dict]:
    """Select one edge per conversation block, matching the result of a search over all turns.

    Each edge has a zero-based `block`, `entry` and `outcome` states, a `cost`, and the `rank` of
    its audit string among edges with the same block and entry state.
    """
    outgoing = defaultdict(list)
    incoming = defaultdict(list)
    for index, edge in enumerate(block_edges):
        source = (edge["block"], edge["entry"])
        target = (edge["block"] + 1, edge["outcome"])
        outgoing[source].append(((edge["rank"], index), edge["cost"], target))
        incoming[target].append(((edge["rank"], index), edge["cost"], source))
    _, labels = find_shortest_path(
        (0, START), max(incoming), outgoing.__getitem__, incoming.__getitem__
    )
    return [block_edges[index] for _, index in labels]


def replay(
    turns: Sequence[str], start_state: int, audit: str
) -> Iterator[tuple[int, str, str | None]]:
    """Apply the edits in `audit`, yielding (input index, edit, new role) for each repaired turn.

    An inserted turn gets the index of the input turn that it precedes.
    """
    state, pos = start_state, 0
    for edit in audit:
        if edit != DELETE:
            role = None if edit == KEEP else expected_role(state)
            yield pos, edit, role
            state = _TRANSITIONS[state][(role or turns[pos])[0]]
        pos += edit != INSERT


def _candidate_edits(turn: str, state: int) -> Iterator[tuple[str, int, int, int]]:
    """Yield (edit, cost, turns consumed, next state) for each edit allowed at `turn`."""
    expected_state = _TRANSITIONS[state][expected_role(state)[0]]
    yield INSERT, EDIT_COSTS[INSERT], 0, expected_state
    if turn == _END:
        if state in _ACCEPTING_STATES:
            yield "", 0, 1, FINISHED
        return
    yield DELETE, EDIT_COSTS[DELETE], 1, state
    role_initial, defect = turn
    if defect in (SOUND, TRUNCATED):
        penalty = TRUNCATION_COST * (defect == TRUNCATED)
        yield REROLE, EDIT_COSTS[REROLE] + penalty, 1, expected_state
        if role_initial in _TRANSITIONS[state]:
            yield KEEP, EDIT_COSTS[KEEP] + penalty, 1, _TRANSITIONS[state][role_initial]


def _tables() -> tuple[dict, dict]:
    """Index all `_candidate_edits` by (turn, state) and by (turn, step, next state)."""
    outgoing = defaultdict(list)
    incoming = defaultdict(list)
    turns = map(
        "".join,
        product(["s", "u", "a", OTHER_ROLE], [SOUND, BLANK, DUPLICATE, TRUNCATED]),
    )
    for turn, state in product([*turns, _END], OPEN_STATES):
        for edit, cost, step, next_state in _candidate_edits(turn, state):
            outgoing[turn, state].append((edit, cost, step, next_state))
            incoming[turn, step, next_state].append((edit, cost, state))
    return outgoing, incoming


_OUT_OF, _INTO = _tables()


def _outgoing_edges(
    turns: Sequence[str], node: Node
) -> Iterator[tuple[str, int, Node]]:
    pos, state = node
    if pos < len(turns):
        for edit, cost, step, next_state in _OUT_OF[turns[pos], state]:
            yield edit, cost, (pos + step, next_state)


def _incoming_edges(
    turns: Sequence[str], node: Node
) -> Iterator[tuple[str, int, Node]]:
    pos, state = node
    for step in (0, 1):
        if 0 <= pos - step < len(turns):
            for edit, cost, prev_state in _INTO[turns[pos - step], step, state]:
                yield edit, cost, (pos - step, prev_state)
