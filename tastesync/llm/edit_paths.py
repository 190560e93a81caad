"""Compute minimum-cost edits that make roles alternate, vectorized over many segments of turns.

A node pairs a position in a segment with a state of the grammar ``(s?(ua)+)?``, and an edge is an
edit. Dynamic programming computes each node's minimum cost to the end. Edges on optimal paths are
then ranked by the first 1, 2, 4, ... letters of the lexicographically smallest edit script (audit
string) that starts with them, as in suffix array construction by prefix doubling. Each node takes
its lowest-ranked edge, and the jump pointers reconstruct a path of length n in O(log n) steps.
"""

from typing import NamedTuple

import numpy as np

# Grammar states, named after the most recent role.
START, AFTER_SYSTEM, AFTER_USER, AFTER_ASSISTANT = STATES = range(4)
# Sentinel exit state: the segment ends its conversation, so it must finish in an accepting state.
CLOSED = -1
EXITS = (*STATES, CLOSED)

# A turn is encoded as one byte: the state its role leads to (0 for other roles), plus these flags.
ROLE_BITS, MUST_GO, TRUNCATED = 3, 4, 8

# Edit operations, ordered alphabetically by code. The end-of-script marker sorts first.
_END, DELETE, INSERT, KEEP, REROLE = _EDITS = range(5)
EDIT_CODES = np.frombuffer(b"\0DIKR", np.uint8)
DELETE_COST = 3
INSERT_COST = 2
REROLE_COST = 2
TRUNCATED_COST = 1
INFINITE_COST = 1 << 29

# Transition table: the state reached from each state by its expected role (user or assistant).
_NEXT_STATE = np.array([AFTER_USER, AFTER_USER, AFTER_ASSISTANT, AFTER_USER])
_ACCEPTING_STATES = [START, AFTER_ASSISTANT]
_MAX_CONSECUTIVE_INSERTS = 2


class Paths(NamedTuple):
    """The concatenated edits of all segments, with ``offsets`` marking where each segment starts.

    For each edit, ``places`` is the index of its turn within the segment and ``states`` is the
    resulting state.
    """

    offsets: np.ndarray
    edits: np.ndarray
    places: np.ndarray
    states: np.ndarray


class EditGraph:
    """Edit graph over the segments of ``turns`` delimited by ``offsets``.

    Each segment must end in its corresponding state in ``exit_states``. An insert is attached to
    the following turn, so only a ``CLOSED`` segment can end with one.
    """

    def __init__(self, turns: np.ndarray, offsets: np.ndarray, exit_states: np.ndarray):
        self._lengths = np.diff(offsets)
        self._first_layers = offsets[:-1] + np.arange(len(exit_states))
        last_layers = self._first_layers + self._lengths
        edge_costs, targets = _arcs(turns, last_layers, exit_states)
        self._costs = _compute_costs_to_end(
            edge_costs, targets, last_layers, self._lengths
        )

        node_costs = self._costs.reshape(-1, len(STATES), 1)
        is_optimal = (edge_costs + self._costs[targets] == node_costs) & (
            node_costs < INFINITE_COST
        )
        sources, edits = np.divmod(np.flatnonzero(is_optimal), len(_EDITS))
        self._rank_by_doubling(sources, edits, targets[is_optimal])

    def costs(self) -> np.ndarray:
        """Return the minimum cost per segment and entry state, or ``INFINITE_COST`` if no path."""
        return self._costs.reshape(-1, len(STATES))[self._first_layers]

    def ranks(self) -> np.ndarray:
        """Return a sort key for the smallest optimal edit script, per segment and entry state."""
        return self._ranks.reshape(-1, len(STATES))[self._first_layers]

    def paths(self, entry_states: np.ndarray) -> Paths:
        """Return each segment's lexicographically smallest optimal path from its entry state."""
        nodes = self._first_layers * len(STATES) + entry_states
        for pointers in reversed(self._pointers):
            nodes = np.column_stack([nodes, pointers[nodes]]).ravel()
            nodes = nodes[self._edits[nodes] != _END]
        layers = nodes // len(STATES)
        offsets = np.append(layers.searchsorted(self._first_layers), len(nodes))
        turn_indices = layers - np.repeat(self._first_layers, np.diff(offsets))
        return Paths(
            offsets,
            self._edits[nodes],
            turn_indices,
            self._pointers[0][nodes] % len(STATES),
        )

    def _rank_by_doubling(
        self, sources: np.ndarray, edits: np.ndarray, jumps: np.ndarray
    ) -> None:
        """Rank edit scripts by prefix doubling and build the jump pointers.

        After ``k`` iterations, ranks distinguish scripts by their first ``2**k`` letters.
        ``_pointers[k]`` advances a node ``2**k`` edits along its smallest script.
        """
        n_edges = max(len(sources), len(_EDITS))
        first_edges = np.flatnonzero(np.diff(sources, prepend=-1))
        ranks = edits
        best_edges = np.zeros(len(self._costs), np.int64)
        self._pointers: list[np.ndarray] = []
        while True:
            sort_keys = ranks * n_edges + np.arange(len(sources))
            best_edges[sources[first_edges]] = (
                np.minimum.reduceat(sort_keys, first_edges) % n_edges
            )
            self._pointers.append(jumps[best_edges])
            next_edges = best_edges[jumps]
            if (edits[next_edges] == _END).all():
                break
            ranks = np.unique(ranks * n_edges + ranks[next_edges], return_inverse=True)[
                1
            ]
            jumps = jumps[next_edges]
        self._ranks, self._edits = ranks[best_edges], edits[best_edges]


class SegmentSummary(NamedTuple):
    """The costs and ranks needed to combine a segment with its neighbors.

    Both arrays are indexed by exit state (``CLOSED`` last), then entry state. ``costs`` is infinite
    where no path exists, and ``ranks`` orders the smallest optimal edit scripts lexicographically.
    Summaries of consecutive segments are stacked along an additional leading axis.
    """

    costs: np.ndarray
    ranks: np.ndarray


def summarize(turns: np.ndarray) -> SegmentSummary:
    offsets = np.arange(len(EXITS) + 1) * len(turns)
    graph = EditGraph(np.tile(turns, len(EXITS)), offsets, np.array(EXITS))
    return SegmentSummary(
        np.where(graph.costs() < INFINITE_COST, graph.costs(), np.inf), graph.ranks()
    )


def border_states(
    segments: SegmentSummary, entry_state: int, exit_state: int
) -> np.ndarray:
    """Return the states before, between and after segments on their smallest optimal path.

    No edit script of a segment is a prefix of another, so ties between exit states with equal
    total cost can be broken by that segment's ranks alone.
    """
    total_costs = segments.costs[:-1, :CLOSED].copy()
    ranks = segments.ranks[:-1, :CLOSED]
    cost_to_end = segments.costs[-1, exit_state]
    for segment_costs in total_costs[::-1]:
        segment_costs += cost_to_end[:, None]
        cost_to_end = segment_costs.min(axis=0)
    states = [entry_state]
    for segment_totals, segment_ranks in zip(total_costs, ranks):
        states.append(
            np.lexsort((segment_ranks[:, states[-1]], segment_totals[:, states[-1]]))[0]
        )
    return np.array([*states, exit_state], np.int32)


def merge_summaries(segments: SegmentSummary) -> SegmentSummary:
    """Merge consecutive segment summaries, ordering edit scripts by their per-segment ranks."""
    paths = np.array(
        [
            border_states(segments, entry_state, exit_state)
            for exit_state in EXITS
            for entry_state in STATES
        ]
    )
    indices = np.arange(len(segments.costs)), paths[:, 1:], paths[:, :-1]
    ranks = np.unique(segments.ranks[indices], axis=0, return_inverse=True)[1]
    shape = len(EXITS), len(STATES)
    return SegmentSummary(
        segments.costs[indices].sum(axis=1).reshape(shape), ranks.reshape(shape)
    )


def _arcs(
    turns: np.ndarray, last_layers: np.ndarray, exit_states: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each edge's cost and target node, indexed by layer, state and edit.

    A segment has one layer before each turn, plus a final layer after its last turn.
    """
    n_layers = len(turns) + len(exit_states)
    states = np.array(STATES)
    layers = np.delete(np.arange(n_layers), last_layers)
    edge_costs = np.full((n_layers, len(STATES), len(_EDITS)), INFINITE_COST, np.int32)
    target_offsets = np.zeros_like(edge_costs)

    role = (turns & ROLE_BITS)[:, None]
    keep_costs = np.select(
        [turns & MUST_GO > 0, turns & TRUNCATED > 0], [INFINITE_COST, TRUNCATED_COST]
    )
    is_valid_role = (role == _NEXT_STATE) | (role == AFTER_SYSTEM) & (states == START)
    edge_costs[layers, :, KEEP] = np.where(
        is_valid_role, keep_costs[:, None], INFINITE_COST
    )
    edge_costs[layers, :, REROLE] = keep_costs[:, None] + REROLE_COST
    edge_costs[layers, :, DELETE] = DELETE_COST
    target_offsets[layers, :, KEEP] = len(STATES) + role
    target_offsets[layers, :, REROLE] = len(STATES) + _NEXT_STATE
    target_offsets[layers, :, DELETE] = len(STATES) + states

    is_closed = exit_states == CLOSED
    edge_costs[np.append(layers, last_layers[is_closed]), :, INSERT] = INSERT_COST
    edge_costs[last_layers[is_closed, None], _ACCEPTING_STATES, _END] = 0
    edge_costs[last_layers[~is_closed], exit_states[~is_closed], _END] = 0
    target_offsets[:, :, INSERT], target_offsets[:, :, _END] = _NEXT_STATE, states
    return (
        edge_costs,
        target_offsets
        + len(STATES) * np.arange(n_layers, dtype=np.int32)[:, None, None],
    )


def _compute_costs_to_end(
    edge_costs: np.ndarray,
    targets: np.ndarray,
    last_layers: np.ndarray,
    lengths: np.ndarray,
) -> np.ndarray:
    """Compute each node's minimum cost to the end in one backward pass over all segments."""
    costs_by_layer = edge_costs[:, :, _END].copy()
    costs = costs_by_layer.reshape(-1)
    for distance in range(lengths.max() + 1):
        last_layers = last_layers[lengths >= distance]
        lengths = lengths[lengths >= distance]
        layers = last_layers - distance
        layer_edge_costs = edge_costs[layers]
        layer_targets = targets[layers]
        for _ in range(1 + _MAX_CONSECUTIVE_INSERTS):
            costs_by_layer[layers] = (layer_edge_costs + costs[layer_targets]).min(
                axis=2, initial=INFINITE_COST
            )
    return costs
