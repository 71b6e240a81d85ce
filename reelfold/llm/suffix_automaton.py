"""Word-level suffix automaton (Blumer et al., 1985) for one shard of reference passages."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

# Words are never empty, so this separator prevents matches from spanning two passages.
_BOUNDARY = b""


class SuffixAutomaton(NamedTuple):
    """Per-state transitions, suffix link, longest phrase length and lowest containing doc id."""

    moves: list[dict[bytes, int]]
    links: list[int]
    lengths: list[int]
    first_ids: list[int]

    @classmethod
    def of(cls, passages: Iterable[tuple[int, bytes]]) -> "SuffixAutomaton":
        """Index `(doc_id, text)` passages in time and space linear in their word count."""
        transitions, links, lengths, first_ids = automaton = cls([{}], [-1], [0], [0])
        min_id_by_text = {
            text: doc_id for doc_id, text in sorted(passages, reverse=True)
        }
        last = 0
        for text, doc_id in sorted(
            min_id_by_text.items(), key=lambda passage: passage[1]
        ):
            for word in (*text.split(), _BOUNDARY):
                state, last = last, len(transitions)
                transitions.append({})
                links.append(0)
                lengths.append(lengths[state] + 1)
                first_ids.append(doc_id)
                while (
                    state >= 0
                    and (target := transitions[state].setdefault(word, last)) == last
                ):
                    state = links[state]
                if state < 0:
                    continue
                if lengths[target] == lengths[state] + 1:
                    links[last] = target
                    continue
                clone = len(transitions)
                transitions.append(transitions[target].copy())
                links.append(links[target])
                lengths.append(lengths[state] + 1)
                first_ids.append(first_ids[target])
                links[target] = links[last] = clone
                while state >= 0 and transitions[state][word] == target:
                    transitions[state][word] = clone
                    state = links[state]
        return automaton

    def matching_statistics(self, words: list[bytes], doc_id: int) -> list[int]:
        """Return the length of the longest match ending at each word.

        Only matches in documents with an id lower than `doc_id` count.
        """
        transitions, links, lengths, first_ids = self
        state, length, match_lengths = 0, 0, []
        for word in words:
            while True:
                next_state = transitions[state].get(word)
                if next_state is not None and first_ids[next_state] < doc_id:
                    state, length = next_state, length + 1
                    break
                if not state:
                    break
                state = links[state]
                length = lengths[state]
            match_lengths.append(length)
        return match_lengths

    def maximal_spans(
        self, text: bytes, doc_id: int, min_words: int
    ) -> Iterator[tuple[int, int]]:
        """Yield the `(start, stop)` word range of each maximal match of at least `min_words`."""
        match_lengths = self.matching_statistics(text.split(), doc_id)
        for stop, (length, next_length) in enumerate(
            zip(match_lengths, [*match_lengths[1:], 0]), 1
        ):
            if next_length <= length and length >= min_words:
                yield stop - length, stop
