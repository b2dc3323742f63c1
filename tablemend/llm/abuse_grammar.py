"""A weighted grammar for detecting abusive clauses.

Words are mapped to roles, which pass through a cascade of five transducers. The first two detect insults and threats,
the next two discount negated or reported ones, and the last adds weight to remaining insults that target someone.
"""

from __future__ import annotations

from enum import IntEnum

from tablemend.llm.transducers import (
    Arc,
    ArcTable,
    Transducer,
    compose,
    build_arc_table,
)

Role = IntEnum(
    "Role",
    "WORD FILLER INSULT SLIGHT HARM INTENT TARGET REFLEXIVE SPEAKER NEGATION REPORT QUOTE PAUSE STOP LINE "
    "ABUSE MOCKERY THREAT EXCUSED",
    start=0,
)

# Common words for each role, in English, German, French and Spanish. SLIGHT words also have a non-abusive meaning.
VOCABULARY = {
    Role.INSULT: """asshole bastard bitch cretin dimwit dumbass halfwit idiot idiotic idiots imbecile jackass loser
        losers moron moronic morons nitwit scum scumbag stupid arschloch dummkopf trottel abruti connard crétin imbécile
        estúpido gilipollas idiota imbécil""",
    Role.SLIGHT: """brainless clown creep disgusting dumb filth fool freak garbage jerk parasite pathetic pig rat trash
        ugly useless vermin vile worthless dumm schwein ordure basura cerdo""",
    Role.HARM: """beat burn choke destroy drown hang hurt kill murder punch shoot stab strangle""",
    Role.INTENT: """going gonna i'd i'll shall wanna want we'll will""",
    Role.TARGET: """her him them u y'all you you're your bist dich dir euch êtes toi tu vous eres usted""",
    Role.REFLEXIVE: """yourself yourselves""",
    Role.SPEAKER: """i we ich wir je nous yo""",
    Role.NEGATION: """ain't aren't doesn't don't isn't neither never no nobody nor not wasn't weren't won't wouldn't
        kein keine nicht nie jamais pas nunca""",
    Role.REPORT: """alleged called calling calls claimed claims quoted said says shouted told wrote yelled
        nannte sagte dit traité dijo llamó""",
    Role.FILLER: """a all am an are be complete ever is just really so such the to total utter very was were
        ein eine un una une""",
    Role.QUOTE: '"',
    Role.PAUSE: ", : ( )",
    Role.STOP: ". ! ? ; but however aber sondern mais pero",
}

CLAUSE_ENDS = (Role.PAUSE, Role.STOP, Role.LINE)
MAX_CLAUSE_WEIGHT = 3.0

_SENTENCE_ENDS = (Role.STOP, Role.LINE)
_ATTACK_WEIGHTS = {Role.MOCKERY: 0.25, Role.ABUSE: 1.0, Role.THREAT: 2.5}
_TARGETED_WEIGHT = 1.0
_NEGATION_DISCOUNT = 0.9
_REPORTED_SPEECH_DISCOUNT = 0.8
# A negation, intent or target goes out of scope after this many ordinary words.
_SCOPE_WORDS = 2


def get_word_roles() -> dict[str, Role]:
    """Return the role of each word and punctuation mark in the grammar."""
    return {
        word: role for role, words in VOCABULARY.items() for word in words.split()
    } | {"\n": Role.LINE}


def build_grammar() -> ArcTable:
    """Build the arc table of the composed transducer. A line break resets it to its start state."""
    cascade = compose(
        Transducer(None, _insult_transition),
        Transducer((0, False), _threat_transition),
        Transducer(0, _negation_transition),
        Transducer((False, False, False), _reported_speech_transition),
        Transducer((0, False), _target_transition),
    )
    return build_arc_table(cascade, Role)


def _insult_transition(state: None, role: Role) -> Arc:
    attack_role = {Role.INSULT: Role.ABUSE, Role.SLIGHT: Role.MOCKERY}.get(role)
    return (
        (state, attack_role, _ATTACK_WEIGHTS[attack_role])
        if attack_role
        else (state, role, 0.0)
    )


def _threat_transition(state: tuple[int, bool], role: Role) -> Arc:
    """Detect an intent to harm a target, or incitement to self-harm."""
    intent_scope, after_harm = state
    if after_harm and (role == Role.REFLEXIVE or intent_scope and role == Role.TARGET):
        return (0, False), Role.THREAT, _ATTACK_WEIGHTS[Role.THREAT]
    return (
        (
            _update_scope(intent_scope, role, Role.INTENT),
            role == Role.HARM or after_harm and role == Role.FILLER,
        ),
        role,
        0.0,
    )


def _negation_transition(reach: int, role: Role) -> Arc:
    if reach and role in _ATTACK_WEIGHTS:
        return reach, Role.EXCUSED, -_NEGATION_DISCOUNT * _ATTACK_WEIGHTS[role]
    return _update_scope(reach, role, Role.NEGATION), role, 0.0


def _reported_speech_transition(state: tuple[bool, bool, bool], role: Role) -> Arc:
    """Discount attacks that are quoted or follow a non-first-person reporting verb in the same sentence."""
    in_quotes, is_reported, after_speaker = state
    if (in_quotes or is_reported) and role in _ATTACK_WEIGHTS:
        return (
            (in_quotes, is_reported, False),
            Role.EXCUSED,
            -_REPORTED_SPEECH_DISCOUNT * _ATTACK_WEIGHTS[role],
        )
    in_quotes = in_quotes != (role == Role.QUOTE) and role != Role.LINE
    is_reported = (
        is_reported or role == Role.REPORT and not after_speaker
    ) and role not in _SENTENCE_ENDS
    return (in_quotes, is_reported, role == Role.SPEAKER), role, 0.0


def _target_transition(state: tuple[int, bool], role: Role) -> Arc:
    """Add weight when a target appears shortly before an insult or immediately after it."""
    reach, after_insult = state
    is_insult = role in (Role.ABUSE, Role.MOCKERY)
    is_targeted = is_insult and reach or after_insult and role == Role.TARGET
    return (
        (_update_scope(reach, role, Role.TARGET), is_insult and not reach),
        role,
        _TARGETED_WEIGHT if is_targeted else 0.0,
    )


def _update_scope(reach: int, role: Role, trigger: Role) -> int:
    if role == trigger:
        return _SCOPE_WORDS
    return 0 if role in CLAUSE_ENDS else max(reach - (role == Role.WORD), 0)
