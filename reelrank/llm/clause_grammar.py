"""Detect abusive clauses with a cascade of five small weighted finite-state transducers over token classes.

The negation, reported speech and threat transducers relabel tokens based on their scope. The insult transducer tracks
a clause's maximum severity and emits a weighted label at its end. The target transducer downweights untargeted clauses.
The composed transducer makes a single pass over a text and assigns each matched clause a probability of being abusive.
"""

from enum import IntEnum, auto
from functools import reduce

from reelrank.llm.transducers import Transducer


class Symbol(IntEnum):
    """Input token classes and the output labels emitted by the transducers."""

    OTHER = 0
    INSULT = auto()
    VIOLENCE = auto()
    INTENT = auto()
    TARGET = auto()
    NEGATION = auto()
    REPORT = auto()
    QUOTE = auto()
    CLAUSE_END = auto()
    LINE_END = auto()
    CITED_INSULT = auto()
    CITED_VIOLENCE = auto()
    DENIED_INSULT = auto()
    DENIED_VIOLENCE = auto()
    INSULTING_CLAUSE = auto()
    THREATENING_CLAUSE = auto()


# Lowercase lexicons for the closed word classes in English, German, French and Spanish.
CLASS_WORDS = {
    Symbol.VIOLENCE: "kill murder stab shoot strangle hurt töten umbringen erschießen tuer frapper matar golpear",
    Symbol.INTENT: "will i'll we'll gonna going should werde werden vais allons voy vamos",
    Symbol.TARGET: "you you're your yourself yourselves du dich dir euch tu toi te vous tú eres usted",
    Symbol.NEGATION: "not no never nobody isn't aren't ain't don't doesn't won't wouldn't nicht kein keine nie pas "
    "jamais nunca",
    Symbol.REPORT: "said says wrote claimed called calling shouted sagte nannte schrieb dit traité dijo llamó",
    Symbol.QUOTE: '" “ ” „ « »',
    Symbol.CLAUSE_END: ". ! ? ; , but aber mais pero",
}

NEGATION_SCOPE = 4
THREAT_SCOPE = 3
TO_REPORTED_SYMBOL = {
    Symbol.INSULT: Symbol.CITED_INSULT,
    Symbol.VIOLENCE: Symbol.CITED_VIOLENCE,
}
TO_NEGATED_SYMBOL = {
    Symbol.INSULT: Symbol.DENIED_INSULT,
    Symbol.VIOLENCE: Symbol.DENIED_VIOLENCE,
}
INSULT_WEIGHTS = {
    Symbol.INSULT: 1.0,
    Symbol.CITED_INSULT: 0.15,
    Symbol.DENIED_INSULT: 0.05,
}
THREAT_WEIGHTS = {
    Symbol.VIOLENCE: 0.95,
    Symbol.CITED_VIOLENCE: 0.15,
    Symbol.DENIED_VIOLENCE: 0.05,
}
UNTARGETED_WEIGHTS = {Symbol.INSULTING_CLAUSE: 0.5, Symbol.THREATENING_CLAUSE: 0.05}
CLAUSE_TERMINATORS = {Symbol.CLAUSE_END, Symbol.LINE_END, *UNTARGETED_WEIGHTS}


def _negation_transition(words_left: int, symbol: Symbol) -> tuple[int, Symbol, float]:
    """Mark tokens as negated within ``NEGATION_SCOPE`` tokens after a negation in the same clause."""
    if symbol == Symbol.NEGATION:
        return NEGATION_SCOPE, symbol, 1.0
    if symbol in CLAUSE_TERMINATORS or not words_left:
        return 0, symbol, 1.0
    return words_left - 1, TO_NEGATED_SYMBOL.get(symbol, symbol), 1.0


def _reported_speech_transition(
    voice: str, symbol: Symbol
) -> tuple[str, Symbol, float]:
    """Mark tokens as reported speech from a reporting verb to the end of the clause, and inside quotes on a line."""
    if symbol == Symbol.QUOTE:
        voice = "own" if voice == "quoted" else "quoted"
    elif symbol == Symbol.LINE_END or (symbol, voice) == (
        Symbol.CLAUSE_END,
        "reported",
    ):
        voice = "own"
    elif (symbol, voice) == (Symbol.REPORT, "own"):
        voice = "reported"
    return (
        voice,
        symbol if voice == "own" else TO_REPORTED_SYMBOL.get(symbol, symbol),
        1.0,
    )


def _threat_transition(words_left: int, symbol: Symbol) -> tuple[int, Symbol, float]:
    """Relabel a violent verb as ``OTHER`` unless it follows an intent word in its clause within ``THREAT_SCOPE``."""
    if symbol == Symbol.INTENT:
        return THREAT_SCOPE, symbol, 1.0
    if symbol in CLAUSE_TERMINATORS or not words_left:
        return 0, Symbol.OTHER if symbol in THREAT_WEIGHTS else symbol, 1.0
    return words_left - 1, symbol, 1.0


def _insult_transition(
    worst: tuple[float, float], symbol: Symbol
) -> tuple[tuple[float, float], Symbol, float]:
    """Label and score each clause by its highest-weighted insult or threat. Ties are labeled as insults."""
    insult_weight, threat_weight = worst
    if symbol not in CLAUSE_TERMINATORS:
        return (
            (
                max(insult_weight, INSULT_WEIGHTS.get(symbol, 0.0)),
                max(threat_weight, THREAT_WEIGHTS.get(symbol, 0.0)),
            ),
            symbol,
            1.0,
        )
    if insult_weight or threat_weight:
        return (
            (0.0, 0.0),
            (
                Symbol.INSULTING_CLAUSE
                if insult_weight >= threat_weight
                else Symbol.THREATENING_CLAUSE
            ),
            max(worst),
        )
    return worst, symbol, 1.0


def _target_transition(is_aimed: bool, symbol: Symbol) -> tuple[bool, Symbol, float]:
    """Downweight matched clauses that contain no ``TARGET`` token."""
    if symbol in CLAUSE_TERMINATORS:
        return False, symbol, 1.0 if is_aimed else UNTARGETED_WEIGHTS.get(symbol, 1.0)
    return is_aimed or symbol == Symbol.TARGET, symbol, 1.0


def abuse_grammar() -> Transducer:
    """Build the composed transducer. The final arc of a matched clause emits the clause's label and weight."""
    stages = [
        (0, _negation_transition),
        ("own", _reported_speech_transition),
        (0, _threat_transition),
        ((0.0, 0.0), _insult_transition),
        (False, _target_transition),
    ]
    return reduce(
        Transducer.then,
        (
            Transducer.from_rule(initial_state, transition, Symbol)
            for initial_state, transition in stages
        ),
    )
