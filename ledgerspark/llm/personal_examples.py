"""A small labelled table for the recogniser of personal data: made-up people in everyday sentences.

In a pattern, ``{name}``, ``{address}``, ``{birth}`` and ``{id}`` stand for personal
data, ``{word}`` for an invented word, ``{Word}`` for one with a capital, ``{same}`` for the word before it,
``{number}`` for a number and ``{date}`` for a date that is no one's birthday.
"""

from __future__ import annotations

import random

KINDS = ["name", "address", "birth", "id"]

PATTERNS = [
    "My name is {name} and I live at {address}.",
    "my name is {name}, born on {birth}",
    "Name: {name}",
    "Full name: {name}, address: {address}",
    "Patient name: {name}, date of birth: {birth}",
    "Patient: {name}, DOB: {birth}, passport number {id}",
    "Dear Mr. {name}, {word} {word} {word}.",
    "Dear Mrs. {name}, we have your letter of {date}.",
    "Dear Ms. {name},",
    "{Word} {word} was written by Dr. {name} of {Word}.",
    "{word} {word} Mr. {name} {word} {word}.",
    "Please contact {name} for {word} {word}.",
    "Ship to: {name}, {address}",
    "Customer: {name}, {address}",
    "Regards, {name}",
    "She was born on {birth} in {Word}.",
    "He was born {birth} and {word} {word}.",
    "Date of birth: {birth}",
    "The passport number is {id}.",
    "Passport no. {id} was issued on {date}.",
    "Social security number: {id}",
    "SSN {id}",
    "Her address is {address}.",
    "We live at {address}, {word} {word} {word}.",
    "The parcel went to {address} on {date}.",
    "Mein Name ist {name}, geboren am {birth}.",
    "Herr {name} wohnt in der {address}.",
    "Sehr geehrte Frau {name},",
    "Je m'appelle {name} et {word} {word}.",
    "Monsieur {name}, né le {birth}",
    "Me llamo {name} y {word} {word}.",
    "La señora {name} nacida el {birth}",
]
PLAIN_PATTERNS = [
    "{Word} {word} {word} {word} {word}, {word} {word} {word}.",
    "{Word} {word} {number} {word} {word} {word}.",
    "{word} {word} {Word} {word} {word} {Word} {word}.",
    "{Word} {Word} {word} {word} {Word} {Word}.",
    "{word} is the {word} of {word} and {word} in {word}.",
    "{Word}. {word} {number}, {number} {word}",
    "The {word} was {word} on {date} at {number} {word}.",
    "Licensed under the {Word} License, version {number}.",
    "{Word} street and {word} road are {word}.",
    "The name of the {word} is {word}.",
    "The address of the {word} {word} {number}.",
    "{number} {word} {number} {word} {number}",
    "{Word} number {number} of {number}",
    "{word} {word} token = {number} {word}",
    "Der {word} ist die {Word} und {word} {Word} am {date}.",
    "Le {word} de la {word} est {word} le {date}.",
    "El {word} de la {word} con {Word} {number}.",
    "Home | About | Contact | {Word}",
    "Born to {word}, {word} is the {word} by {word}.",
    "{word} {word}. {Word}. {Word}. {Word}, {word} {word} {word}.",
    "{Word}. {word}.",
    "{word}. {Word}. {Word} {word} {word} {word}.",
    "To {word}. To. In. {Word} {word}, is {word}.",
    "{Word} +1 ({number}) {number} {word} {word}.",
    "{Word} {Word} {Word} {Word} {Word} {Word} {Word} {Word} {Word} {Word} {Word} {Word}",
    "{Word}, {Word}, {Word}, {Word}, {Word}, {Word}, {Word}, {word} {word}",
    "To {same} {same} {same} {same} {same} {word} {word}",
    "{Word} {same} {same} {same} {same} {same} {same} {word}",
    "{Word}. {same}. {same}. {same}. {same}. {same}. {word} {word}",
    "{word} {Word}, {same}, {same}, {same}, {same}, {same}, {same}, {Word}",
    "{Word}!! {Word}!! {number}!! {Word}!! {Word}!! {Word}!!",
    "{word} +1 ({number}) {number} {word} {word} {word}",
    "{word} {number} {Word}. {Word} {word} {Word}",
]
STREETS = ["{Word} Street", "{Word} Road", "{Word} Avenue", "{Word} Lane", "{Word} Drive", "{Word} St."]
SYLLABLES = ["an", "be", "cor", "da", "el", "fin", "gre", "ha", "il", "jo", "ka", "len", "mi", "nor", "ol", "pe", "ra", "sen", "tho", "ul", "ver", "wil", "ya", "zer", "ü", "é", "ñ"]
MONTHS = ["January", "February", "March", "April", "May", "June", "July", "August", "September", "October", "November", "December"]


def labelled_sentences(seed: int = 1, repeats: int = 10) -> list[tuple[str, list[tuple[str, int, int]]]]:
    """Sentences with the kind, start and end of the personal data in each; every pattern occurs ``repeats`` times."""
    rnd = random.Random(seed)

    def word() -> str:
        return "".join(rnd.choices(SYLLABLES, k=rnd.randint(1, 4)))

    def date() -> str:
        day, month, year = rnd.randint(1, 28), rnd.randint(1, 12), rnd.randint(1930, 2024)
        return rnd.choice([f"{day} {MONTHS[month - 1]} {year}", f"{day:02}.{month:02}.{year}", f"{year}-{month:02}-{day:02}", f"{month:02}/{day:02}/{year}"])

    def address() -> str:
        place = f"{rnd.randint(1, 999)} {rnd.choice(STREETS).format(Word=word().title())}"
        german = f"{word().title()}straße {rnd.randint(1, 200)}"
        return rnd.choice([place, f"{place}, {word().title()}", f"{place}, {rnd.randint(10000, 99999)} {word().title()}", german, f"{german}, {rnd.randint(10000, 99999)} {word().title()}"])

    def number() -> str:
        return rnd.choice([str(rnd.randint(0, 10 ** rnd.randint(1, 18))), f"{rnd.randint(1, 9)}.{rnd.randint(0, 9)}"])

    make = {
        "name": lambda: " ".join(word().title() for _ in range(rnd.choice([2, 2, 2, 3]))),
        "address": address,
        "birth": date,
        "id": lambda: rnd.choice([f"{rnd.choice('ABCXYZ')}{rnd.randint(10**6, 10**8)}", f"{rnd.randint(100, 999)}-{rnd.randint(10, 99)}-{rnd.randint(1000, 9999)}"]),
        "word": word,
        "Word": lambda: word().title(),
        "number": number,
        "date": date,
    }
    sentences = []
    for pattern in (PATTERNS + PLAIN_PATTERNS * 2) * repeats:
        text, spans, value = "", [], ""
        for piece in pattern.split("{"):
            kind, closed, rest = piece.partition("}")
            if not closed:
                text += piece
                continue
            value = make[kind]() if kind != "same" else value
            if kind in KINDS:
                spans.append((kind, len(text), len(text) + len(value)))
            text += value + rest
        sentences.append((text.upper(), []) if not spans and rnd.random() < 0.15 else (text, spans))
    return sentences
