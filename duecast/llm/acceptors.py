"""Find word pairs at edit distance one by composing a minimal acceptor with a one-edit transducer and itself.

The transducer copies a prefix, makes exactly one edit and copies the suffix. The edit either substitutes
a letter with one that sorts later or deletes the last letter of a run. Applied in both directions, this
covers every insertion, deletion and substitution, and each pair of words has exactly one path.
"""

from collections.abc import Iterator, Sequence
from itertools import combinations
from os.path import commonprefix

# END labels the end-of-word arc. It leads to the only accepting state, which has no outgoing arcs.
END, ACCEPTING = "", 0


class Acceptor:
    """Minimal deterministic acceptor for a sorted list of distinct words (Daciuk et al., 2000).

    ``arcs[state]`` maps a letter to the next state and an offset: the number of words accepted through
    the state's earlier arcs. The offsets along a word's path sum to its index in the list.
    """

    def __init__(self, words: Sequence[str]):
        self.arcs: list[dict[str, tuple[int, int]]] = [{}]
        self._accepted = [1]
        registry: dict[tuple, int] = {}
        pending_states, previous_word = [[]], ""

        def replace_or_register(depth: int) -> int:
            """Replace the deepest pending state with its registered equivalent, registering it if it is new."""
            arcs = tuple(pending_states.pop())
            state = registry.get(arcs) or registry.setdefault(
                arcs, self._add_state(arcs)
            )
            if depth:
                pending_states[-1].append((previous_word[depth - 1], state))
            return state

        for word in words:
            prefix_length = len(commonprefix((previous_word, word)))
            for depth in range(len(previous_word), prefix_length, -1):
                replace_or_register(depth)
            pending_states.extend([] for _ in word[prefix_length:])
            pending_states[-1].append((END, ACCEPTING))
            previous_word = word
        for depth in range(len(previous_word), -1, -1):
            self.initial = replace_or_register(depth)

    def _add_state(self, arcs: tuple) -> int:
        indexed_arcs, word_count = {}, 0
        for letter, target in arcs:
            indexed_arcs[letter] = target, word_count
            word_count += self._accepted[target]
        self.arcs.append(indexed_arcs)
        self._accepted.append(word_count)
        return len(self.arcs) - 1

    def one_edit_pairs(self, edit_first: bool = False) -> Iterator[tuple[int, int]]:
        """Yield the indices of every word pair accepted by the acceptor-transducer-acceptor composition.

        Both acceptors are in the same state before the edit, so each state is expanded once for all
        paths that reach it. With ``edit_first``, the edit must occur at the first position.
        """
        prefix_offsets = {self.initial: [0]}
        # States are numbered after their successors, so descending order is topological.
        for state in (
            [self.initial] if edit_first else range(self.initial, ACCEPTING, -1)
        ):
            bases = prefix_offsets.pop(state)
            for target, offset in self.arcs[state].values():
                prefix_offsets.setdefault(target, []).extend(
                    [base + offset for base in bases] if offset else bases
                )
            if len(self.arcs[state]) > 1:
                for left_offset, right_offset in self._copy_to_end(self._edits(state)):
                    for base in bases:
                        yield base + left_offset, base + right_offset

    def _edits(self, state: int) -> list[tuple[int, int, int, int]]:
        """Return the composed states after one edit at ``state``, as a state and an offset for each side."""
        arcs = self.arcs[state]
        composed = [
            left + right
            for left, right in combinations(
                [arcs[letter] for letter in arcs if letter != END], 2
            )
        ]
        for deleted_letter, (next_state, offset) in arcs.items():
            for letter, (left, next_offset) in self.arcs[next_state].items():
                if letter != deleted_letter and letter in arcs:
                    composed.append((left, offset + next_offset, *arcs[letter]))
        return composed

    def _copy_to_end(
        self, stack: list[tuple[int, int, int, int]]
    ) -> Iterator[tuple[int, int]]:
        """Traverse the arcs common to both sides and yield the pair of offsets for each accepting path."""
        arcs = self.arcs
        while stack:
            left, left_offset, right, right_offset = stack.pop()
            if left == ACCEPTING:
                yield left_offset, right_offset
            left_arcs, right_arcs = arcs[left], arcs[right]
            for letter in left_arcs.keys() & right_arcs.keys():
                (left, left_delta), (right, right_delta) = (
                    left_arcs[letter],
                    right_arcs[letter],
                )
                stack.append(
                    (left, left_offset + left_delta, right, right_offset + right_delta)
                )
