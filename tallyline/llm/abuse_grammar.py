"""A weighted finite-state grammar for detecting abusive clauses.

A lexicon tags each word and punctuation mark, and five transducers rewrite the tags in sequence. The
first two match insults and threats; the others reweight matches that are targeted, negated or in
reported speech. They are composed into one transducer that scans each line once. For example, "you
idiot" scores high, "you are not an idiot" scores near zero, and "kill the process" does not match.
"""

import re
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from typing import NamedTuple

from tallyline.llm.transducers import Transducer

WORD = "word"
INSULT = "insult"
INTENSIFIER = "intensifier"
VIOLENCE = "violence"
INTENT = "intent"
TARGET = "target"
NEGATION = "negation"
REPORTING = "reporting"
QUOTE = "quote"
PAUSE = "pause"
STOP = "stop"
ABUSE, THREAT = "abuse", "threat"

# Known words and punctuation by tag. Words are listed in English, German, French and Spanish, in that order.
LEXICON = {
    INSULT: """
        asshole assholes bastard bastards bitch clown clowns cretin disgusting dumb dumbass fool fools idiot idiotic
        idiots imbecile jerk loser losers moron moronic morons pathetic scum scumbag stupid trash vermin worthless
        abschaum arschloch depp dummkopf idioten trottel versager vollidiot
        abruti connard connasse crétin débile imbécile ordure salaud
        cabrón estúpida estúpido gilipollas idiota imbécil pendejo
    """,
    INTENSIFIER: "absolute bloody complete fucking total utter verdammter espèce putain maldito pedazo",
    VIOLENCE: """
        beat hurt kill murder punch shoot stab strangle
        erschießen töten umbringen verprügeln
        frapper tabasser tuer
        golpear matar mataré
    """,
    INTENT: "'ll going gonna shall will werde werden allons vais vamos voy",
    TARGET: "u ya you your yourself dich dir du euch te toi tu vous eres tú usted",
    NEGATION: "'t cannot never no nobody not kein keine nicht nie niemals jamais ne pas jamás nunca",
    REPORTING: """
        called claimed quoted reported said says shouted told wrote
        nannte sagte schrieb
        dit traité écrit
        dijo escribió llamó
    """,
    QUOTE: '" “ ” „ « »',
    PAUSE: ", but aber mais pero",
    STOP: ". ! ? ;",
}

_TOKEN_PATTERN = re.compile(r"""'(?:t|ll)\b|[^\W\d_]+|["“”„«»,.!?;]""")
_TAGS = [WORD, *LEXICON, ABUSE, THREAT]
_MATCH_TAGS = (ABUSE, THREAT)

# The scope in words of a target, intent or negation cue, and the maximum distance from a verb to its object.
_CUE_SCOPE_WORDS = 4
_OBJECT_SCOPE_WORDS = 2

# Weight multipliers. An unmodified insult has weight 1.
_STACKED = 1.25
_AIMED = 2.5
_THREATENED = 1.5
_INTENDED = 3.0
_NEGATED = 0.1
_REPORTED = 0.2


class Clause(NamedTuple):
    """A lowercased matching clause, with the kind of its highest-weighted match and the total match weight."""

    clause: str
    kind: str
    weight: float


class AbuseGrammar:
    """The composed grammar. Out-of-vocabulary words starting with one of ``insult_stems`` are tagged as insults."""

    def __init__(
        self, insult_stems: Sequence[str] = (), lexicon: Mapping[str, str] = LEXICON
    ):
        self._stems = tuple(insult_stems)
        self._tags = {
            word: tag for tag, words in lexicon.items() for word in words.split()
        }
        rules = [
            (False, _insult_transition),
            ((0, 0, 0), _threat_transition),
            (0, _target_transition),
            (0, _negation_transition),
            ((False, False), _reported_speech_transition),
        ]
        self._machine = reduce(
            Transducer.then,
            (Transducer.from_rule(_TAGS, start, rule) for start, rule in rules),
        )
        # A line can only match if it contains at least one of these substrings.
        self.triggers = [
            *self._stems,
            *(word for word, tag in self._tags.items() if tag in (INSULT, VIOLENCE)),
        ]

    def clauses(self, line: str) -> Iterator[Clause]:
        """Yield the clauses of a lowercased line that contain a match."""
        tokens = _TOKEN_PATTERN.findall(line.replace("’", "'"))
        tags = [
            self._tags.get(token) or (INSULT if token.startswith(self._stems) else WORD)
            for token in tokens
        ]
        start, matches = 0, []
        for index, arc in enumerate(self._machine.run([*tags, STOP])):
            if arc.output in _MATCH_TAGS:
                matches.append((arc.weight, arc.output))
            elif arc.output == STOP:
                if matches:
                    yield Clause(
                        " ".join(tokens[start:index]),
                        max(matches)[1],
                        sum(weight for weight, _ in matches),
                    )
                start, matches = index + 1, []


def _update_cue_scope(
    remaining: int, tag: str, cue: str, reach: int = _CUE_SCOPE_WORDS
) -> int:
    """Return the number of words left in a cue's scope after ``tag``. ``PAUSE`` and ``STOP`` end the scope."""
    if tag == cue:
        return reach
    return 0 if tag in (PAUSE, STOP) else max(remaining - 1, 0)


def _insult_transition(is_primed: bool, tag: str) -> tuple[str, float, bool]:
    """Match an insult, boosting its weight if it directly follows an intensifier or another insult."""
    if tag == INSULT:
        return ABUSE, _STACKED if is_primed else 1.0, True
    return tag, 1.0, tag == INTENSIFIER


def _threat_transition(
    cues: tuple[int, int, int], tag: str
) -> tuple[str, float, tuple[int, int, int]]:
    """Match a violent verb followed by a target. An intent cue boosts the weight and allows either order."""
    intent, target, violence = cues
    if (tag == TARGET and violence) or (tag == VIOLENCE and target and intent):
        return THREAT, _THREATENED * (_INTENDED if intent else 1.0), (0, 0, 0)
    next_state = (
        _update_cue_scope(intent, tag, INTENT),
        _update_cue_scope(target, tag, TARGET),
        _update_cue_scope(violence, tag, VIOLENCE, _OBJECT_SCOPE_WORDS),
    )
    return tag, 1.0, next_state


def _target_transition(reach: int, tag: str) -> tuple[str, float, int]:
    """Boost the weight of an insult within the scope of a second-person cue."""
    return (
        tag,
        _AIMED if tag == ABUSE and reach else 1.0,
        _update_cue_scope(reach, tag, TARGET),
    )


def _negation_transition(reach: int, tag: str) -> tuple[str, float, int]:
    """Downweight a match within the scope of a negation."""
    return (
        tag,
        _NEGATED if tag in _MATCH_TAGS and reach else 1.0,
        _update_cue_scope(reach, tag, NEGATION),
    )


def _reported_speech_transition(
    state: tuple[bool, bool], tag: str
) -> tuple[str, float, tuple[bool, bool]]:
    """Downweight a match that is quoted or follows a reporting verb in the same sentence."""
    is_quoted, is_reported = state
    weight = _REPORTED if tag in _MATCH_TAGS and (is_quoted or is_reported) else 1.0
    return (
        tag,
        weight,
        (
            is_quoted != (tag == QUOTE),
            tag == REPORTING or (is_reported and tag != STOP),
        ),
    )
