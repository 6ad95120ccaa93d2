"""Cheapest edits that make the roles of chat turns alternate.

A conversation may be empty; else it has an optional system turn and then user
and assistant in turn.  Reading it leads through four states: nothing read,
system, user and assistant.  ``EditPaths`` works on many pieces of
conversations at once and answers, for every state before and after a piece,
what the cheapest edits cost and which letters they have.
"""

from __future__ import annotations

import numpy as np

START, SYSTEM, USER, ASSISTANT = range(4)
#: The state that follows when the next role is put in or corrected.
NEXT = np.array([USER, USER, ASSISTANT, USER])
ROLES = {USER: b"user", ASSISTANT: b"assistant"}
#: Per first letter of a role (s, u, a, other) and state: the state after keeping a turn; 4 is none.
KEEP = np.array([[SYSTEM, 4, 4, 4], [USER, USER, 4, USER], [4, 4, ASSISTANT, 4], [4, 4, 4, 4]])
INITIALS = {b"s": 0, b"u": 1, b"a": 2}

REROLE_COST, DELETE_COST, TRUNCATED_COST, INSERT_COST = 1, 2, 5, 5
#: What a conversation still needs after its last turn, per state.
END_COST = np.array([0, 2 * INSERT_COST, INSERT_COST, 0])
END_EDITS = ["", "II", "I", ""]
NEVER = 1 << 40
#: Letters of delete, insert, keep and rerole, in ASCII order; the end comes before, dead ends after them.
LETTERS = np.frombuffer(b"\0DIKR~", np.uint8)


class EditPaths:
    """Cheapest edits of pieces of conversations, given turn by turn.

    ``initials``: index into KEEP; ``unwanted``: whether a turn must go;
    ``truncated``: whether it costs extra to leave it; ``sizes``: turns per piece.

    The nodes are (place, state after the piece, state here).  Costs to the end
    come first; the edits that reach them link the nodes.  Nodes are then ranked
    by their next 1, 2, 4, ... letters, each time from the ranks of half that
    length and the node that far on.
    """

    def __init__(self, initials: np.ndarray, unwanted: np.ndarray, truncated: np.ndarray, sizes: np.ndarray) -> None:
        self._first = np.cumsum(sizes + 1) - (sizes + 1)
        ends = self._first + sizes
        places = int(np.sum(sizes + 1))
        turn = np.ones(places, bool)
        turn[ends] = False
        kept = np.full((places, 4), 4)
        kept[turn] = np.where(unwanted[:, None], 4, KEEP[initials])
        stay, rerole = np.zeros(places, np.int64), np.full(places, NEVER)
        stay[turn] = TRUNCATED_COST * truncated
        rerole[turn] = np.where(unwanted, NEVER, REROLE_COST + TRUNCATED_COST * truncated)

        def edits(at: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            """Cost of deleting, keeping and reroling the turns ``at``, each state to each end."""
            reachable = np.concatenate([after, np.full((len(at), 4, 1), NEVER)], axis=2)
            to = np.broadcast_to(kept[at][:, None, :], after.shape)
            return (DELETE_COST + after, stay[at, None, None] + np.take_along_axis(reachable, to, 2),
                    rerole[at, None, None] + after[:, :, NEXT])

        cost = np.full((places, 4, 4), NEVER)
        cost[ends] = np.where(np.eye(4, dtype=bool), 0, NEVER)
        longest_first = np.argsort(-sizes, kind="stable")
        left = np.cumsum(np.bincount(sizes)[::-1])[::-1]  # pieces of at least so many turns
        for back in range(1, int(sizes.max(initial=0)) + 1):
            at = ends[longest_first[:left[back]]] - back
            direct = np.minimum.reduce(edits(at, cost[at + 1]))
            inserted = np.minimum(direct, INSERT_COST + direct[:, :, NEXT])
            cost[at] = np.minimum(NEVER, np.minimum(inserted, 2 * INSERT_COST + direct[:, :, NEXT[NEXT]]))

        at = np.flatnonzero(turn)
        delete, keep, rerole_cost = edits(at, cost[at + 1])
        here, state = cost[at], np.arange(4)
        optimal = [here >= NEVER, here == delete, here == INSERT_COST + here[:, :, NEXT], here == keep, here == rerole_cost]
        node = np.arange(cost.size).reshape(cost.shape)
        base, end = node[at, :, :1], node[at + 1, :, :1]
        letter = np.zeros(cost.shape, np.int64)
        letter[at] = np.select(optimal, [5, 1, 2, 3, 4])
        letter[ends] = np.where(np.eye(4, dtype=bool), 0, 5)
        follow = node.copy()
        follow[at] = np.select(optimal, [node[at], end + state, base + NEXT, end + kept[at][:, None, :] % 4, end + NEXT])

        self._letter, ranks, jump = letter.ravel(), letter.ravel(), follow.ravel()
        self._jumps = [jump]  # the node 1, 2, 4, ... edits on
        while True:
            ranks = np.unique(ranks * (int(ranks.max(initial=0)) + 1) + ranks[jump], return_inverse=True)[1]
            further = jump[jump]
            if np.array_equal(further, jump):
                break
            jump = further
            self._jumps.append(jump)
        #: Per piece, state before and state after: cost and the letters' place in ASCII order.
        self.cost = cost[self._first].transpose(0, 2, 1)
        self.order = ranks.reshape(cost.shape)[self._first].transpose(0, 2, 1)

    def letters(self, piece: int, before: int, after: int) -> str:
        """The first in ASCII order of the cheapest edits that lead through a piece."""
        path = np.array([(self._first[piece] * 4 + after) * 4 + before])
        for jump in self._jumps:
            path = np.concatenate([path, jump[path]])
            if not self._letter[path[-1]]:
                break
        found = self._letter[path]
        return LETTERS[found[found > 0]].tobytes().decode()


def choose_states(cost: np.ndarray, order: np.ndarray) -> list[int]:
    """States between the pieces of one conversation (one more than pieces) on its cheapest path.

    Of equally cheap paths the one with the first letters in ASCII order counts.
    """
    rest, choices = END_COST, []
    for c, o in zip(cost[::-1], order[::-1], strict=True):
        total = c + rest
        choices.append(np.lexsort((o, total))[:, 0])
        rest = total.min(axis=1)
    states = [START]
    for choice in choices[::-1]:
        states.append(int(choice[states[-1]]))
    return states


def edited(roles: list[bytes], texts: list[bytes], letters: str, state: int) -> list[bytes]:
    """``role:text`` of the turns that are left after the edits, from a ``state`` on."""
    lines, place = [], 0
    for letter in letters:
        if letter == "D":
            place += 1
            continue
        if letter == "K":
            role, state = roles[place], int(KEEP[INITIALS[roles[place][:1]], state])
        else:
            state = int(NEXT[state])
            role = ROLES[state]
        lines.append(role + b":" + (b"" if letter == "I" else texts[place]))
        place += letter != "I"
    return lines
