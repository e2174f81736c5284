"""Weighted finite-state grammar for detecting abusive clauses.

Tokens are mapped to symbols. Five small transducers rewrite the symbols and assign arc weights.
They are composed into one deterministic transducer that scans a line in a single pass. A clause's
score is the sum of its attack scores, multiplied by the weight of the arc that ends the clause.
"""

import re
from collections.abc import Callable, Hashable, Iterator, Mapping
from dataclasses import dataclass
from functools import reduce

WORD = "word"
INSULT = "insult"
VIOLENCE = "violence"
TARGET = "target"
INTENT = "intent"
BOOSTER = "booster"
NEGATOR = "negator"
REPORTER = "reporter"
QUOTE = "quote"
PAUSE, END = "pause", "end"
# Output symbols emitted for an insult and for a targeted threat.
ABUSE, THREAT = "abuse", "threat"
_ATTACKS = (ABUSE, THREAT)

# English words and punctuation for each symbol. A trailing `*` marks a stem, matched as a prefix.
ENGLISH = {
    INSULT: "asshole* bastard* bitch* clown cretin* disgusting dumb dumbass* fool idiot* imbecile* "
    "jerk loser* moron* pathetic scum scumbag* stupid trash ugly worthless",
    VIOLENCE: "burn destroy hurt kill murder punch rape shoot slap stab strangle torture",
    TARGET: "you you're your yours yourself yourselves",
    INTENT: "gonna i'll shall we'll will",
    BOOSTER: "absolute complete damn fucking such total utter",
    NEGATOR: "ain't aren't can't don't hardly isn't never no nobody not wasn't won't wouldn't",
    REPORTER: "called claimed claims quoted reported said says shouted told wrote yelled",
    QUOTE: '" “ ” « »',
    PAUSE: ",",
    END: ". ! ? ; but",
}
_SYMBOLS = (WORD, *ENGLISH, *_ATTACKS)
_TOKEN_PATTERN = re.compile(r"[^\W_]+(?:['’][^\W_]+)?|[\"“”«»,.!?;]|\Z")

# Number of tokens for which a negation or a statement of intent stays in scope.
_NEGATION_WINDOW = 4
_INTENT_WINDOW = 3

State = Hashable
# (next state, output symbol, weight)
Arc = tuple[State, str, float]


@dataclass(frozen=True)
class Transducer:
    """A deterministic weighted transducer. Composition multiplies arc weights."""

    start: State
    arcs: Mapping[tuple[State, str], Arc]

    @classmethod
    def explore(
        cls, start: State, transition: Callable[[State, str], Arc]
    ) -> "Transducer":
        """Build a transducer from all states reachable via `transition`, numbered from 0."""
        states, state_ids, arcs = [start], {start: 0}, {}
        for state in states:
            for symbol in _SYMBOLS:
                next_state, output, weight = transition(state, symbol)
                if next_state not in state_ids:
                    state_ids[next_state] = len(states)
                    states.append(next_state)
                arcs[state_ids[state], symbol] = state_ids[next_state], output, weight
        return cls(0, arcs)

    def compose(self, other: "Transducer") -> "Transducer":
        """Return the composition that feeds this transducer's output into `other`."""

        def transition(state_pair: tuple[State, State], symbol: str) -> Arc:
            left_state, intermediate, left_weight = self.arcs[state_pair[0], symbol]
            right_state, output, right_weight = other.arcs[state_pair[1], intermediate]
            return (left_state, right_state), output, left_weight * right_weight

        return Transducer.explore((self.start, other.start), transition)


def _insult_transition(boosted: bool, symbol: str) -> Arc:
    """Emit ABUSE for an INSULT, with a higher weight directly after a BOOSTER."""
    if symbol == INSULT:
        return False, ABUSE, 1.5 if boosted else 1.0
    return symbol == BOOSTER, symbol, 1.0


def _threat_transition(state: tuple[int, bool], symbol: str) -> Arc:
    """Emit THREAT for VIOLENCE followed by TARGET, with a higher weight shortly after INTENT."""
    intent_window, after_violence = state
    if symbol == TARGET and after_violence:
        return (0, False), THREAT, 2.0 if intent_window else 1.0
    if symbol == VIOLENCE:
        return (intent_window, True), symbol, 1.0
    return (
        (_INTENT_WINDOW if symbol == INTENT else max(intent_window - 1, 0), False),
        symbol,
        1.0,
    )


def _negation_transition(reach: int, symbol: str) -> Arc:
    """Down-weight attacks that occur shortly after a NEGATOR."""
    if symbol in (NEGATOR, PAUSE, END):
        return _NEGATION_WINDOW if symbol == NEGATOR else 0, symbol, 1.0
    return max(reach - 1, 0), symbol, 0.05 if reach and symbol in _ATTACKS else 1.0


def _reported_speech_transition(voice: str, symbol: str) -> Arc:
    """Down-weight attacks after a REPORTER until END or, if a quotation opens, until it closes."""
    transitions = {
        ("own", REPORTER): "reported",
        ("reported", END): "own",
        ("reported", QUOTE): "quoted",
        ("quoted", QUOTE): "own",
    }
    weight = 0.15 if voice != "own" and symbol in _ATTACKS else 1.0
    return transitions.get((voice, symbol), voice), symbol, weight


def _target_transition(addressed: bool, symbol: str) -> Arc:
    """Double the score of a clause that addresses someone."""
    if symbol == END:
        return False, END, 2.0 if addressed else 1.0
    return addressed or symbol in (TARGET, THREAT), symbol, 1.0


class Grammar:
    """The composed transducer and its lexicon: words per symbol plus extra weighted insults."""

    def __init__(self, words: Mapping[str, str], insults: Mapping[str, float]):
        transducers = (
            Transducer.explore(False, _insult_transition),
            Transducer.explore((0, False), _threat_transition),
            Transducer.explore(0, _negation_transition),
            Transducer.explore("own", _reported_speech_transition),
            Transducer.explore(False, _target_transition),
        )
        self._machine = reduce(Transducer.compose, transducers)
        self._lexicon = {
            pattern: (INSULT, weight) for pattern, weight in insults.items()
        }
        for symbol, patterns in words.items():
            self._lexicon |= dict.fromkeys(patterns.split(), (symbol, 1.0))
        stems = [pattern for pattern in self._lexicon if pattern.endswith("*")]
        self._stem_lengths = sorted({len(stem) - 1 for stem in stems}, reverse=True)

    def trigger(self) -> str:
        """Return a prefilter regex that any lowercased line containing an attack must match."""
        triggers = [
            key
            for key, entry in self._lexicon.items()
            if entry[0] in (INSULT, VIOLENCE)
        ]
        return "|".join(
            re.escape(re.split(r"[*'’]", pattern)[0]) for pattern in triggers
        )

    def clauses(self, line: str) -> Iterator[tuple[int, int, str, float]]:
        """Yield (start, end, attack type, score) for each clause that contains an attack."""
        state = self._machine.start
        start = None
        score = 0.0
        attack_type = ABUSE
        for token in _TOKEN_PATTERN.finditer(line):
            symbol, token_weight = self._look_up(token[0].lower().replace("’", "'"))
            state, output, arc_weight = self._machine.arcs[state, symbol]
            start = token.start() if start is None else start
            if output in _ATTACKS:
                score += token_weight * arc_weight
                attack_type = THREAT if output == THREAT else attack_type
            elif output == END:
                if score:
                    yield start, token.start(), attack_type, score * arc_weight
                start, score, attack_type = None, 0.0, ABUSE

    def _look_up(self, word: str) -> tuple[str, float]:
        if word in self._lexicon:
            return self._lexicon[word]
        for length in self._stem_lengths:
            if entry := self._lexicon.get(f"{word[:length]}*"):
                return entry
        return WORD if word else END, 1.0
