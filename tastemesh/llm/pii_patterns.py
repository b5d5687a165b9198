"""Java regex patterns, given names and alphabets for detecting and replacing PII."""

import unicodedata
from functools import cache
from itertools import groupby

# Scripts written without spaces or with attached particles, whose letters can be directly
# adjacent to a number or a word in another script.
_UNSPACED = "".join(
    rf"\p{{Is{script}}}"
    for script in "Han Hiragana Katakana Hangul Thai Lao Khmer Myanmar".split()
)
# The Japanese long vowel mark is not assigned to a specific script, so it is added explicitly.
UNSPACED_LETTER = f"[{_UNSPACED}ー]"
SPACED_LETTER = rf"[a-zA-Z[\p{{L}}&&[^{_UNSPACED}ー]]]"
WORD_CHARACTER = rf"[{SPACED_LETTER}\p{{N}}]"

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"

# Patterns are tried in order. A match must not be preceded or followed by a WORD_CHARACTER.
IDENTIFIERS = {
    "email": (
        rf"(?<![._%+-])(?!@)[{WORD_CHARACTER}._%+-]*+{UNSPACED_LETTER}{{0,16}}+@"
        rf"(?:[\p{{L}}\p{{N}}-]{{1,63}}+\.){{1,8}}"
        rf"(?:{SPACED_LETTER}{{2,24}}|{UNSPACED_LETTER}{{2}})"
    ),
    "card": r"\d{4}(?:[ -]?\d{4}){3}|3[47]\d\d[ -]?\d{6}[ -]?\d{5}",
    "ssn": r"\d{3}-\d\d-\d{4}",
    "ipv4": rf"(?<!\d\.)(?:{_OCTET}\.){{3}}{_OCTET}(?!\.\d)",
    "phone": (
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}"
        r"|\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d(?:[ .-]?\d){6,11}"
    ),
}

# Titles keyed by the gender they indicate.
TITLES = {
    "female": "Mrs Ms Miss Dame Frau Mme Mlle Madame Sra Señora".split(),
    "male": "Mr Sir Herr Monsieur Sr Señor".split(),
    None: "Dr Prof Professor Rev".split(),
}
# Two capitalised words following one of these phrases are treated as a name.
NAME_CUES = (
    "name is",
    "Name:",
    "Author:",
    "Written by",
    "Signed by",
    "Regards,",
    "Sincerely,",
)
# Lowercase name particles, which are not replaced.
PARTICLES = "al bin da de del della den der di dos du la le van von".split()
# Capitalised words that end a name instead of continuing it.
NAME_STOPWORDS = """
    The This That And But Or If In On At To Of For From With By As Is Was Are Has Had It We You They
""".split()

# Common given names by script and gender. Each is replaced with another from the same list.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): """
        Alice Amanda Amelia Angela Anna Barbara Camille Carmen Catherine Charlotte Claire Claudia
        Elena Elizabeth Emily Emma Fatima Hannah Helen Isabel Jane Jennifer Jessica Julia Karen
        Katharina Laura Linda Lisa Lucia Margaret Maria Marie Mary Monika Nancy Olivia Patricia
        Priya Rachel Sabine Sandra Sarah Sofia Sophie Susan Ursula
    """.split(),
    (
        "latin",
        "male",
    ): """
        Ahmed Alejandro Alexander Andrew Anthony Antonio Benjamin Carlos Charles Christopher Daniel
        David Diego Edward Francisco George Hans Henry Jacques James Javier John Jose Joseph Juan
        Kevin Klaus Louis Lukas Manuel Matthew Michael Miguel Mohammed Nicolas Oliver Paul Peter
        Philippe Pierre Richard Robert Stefan Steven Thomas William Wolfgang
    """.split(),
    (
        "cyrillic",
        "female",
    ): """
        Анастасия Анна Дарья Екатерина Елена Ирина Людмила Мария Наталья Ольга Светлана Татьяна
    """.split(),
    (
        "cyrillic",
        "male",
    ): """
        Александр Алексей Андрей Борис Владимир Дмитрий Иван Максим Михаил Николай Павел Сергей
    """.split(),
    (
        "greek",
        "female",
    ): "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Ιωάννα Μαρία Σοφία".split(),
    (
        "greek",
        "male",
    ): "Βασίλης Γιάννης Γιώργος Δημήτρης Κώστας Νίκος Παναγιώτης Χρήστος".split(),
}

# Surname suffixes that are preserved because they indicate gender or language.
SURNAME_ENDINGS = """
    ov ova ev eva ski ska sky skaya son ez ов ова ев ева ин ина ский ская ος ης ας ου
""".split()

# Each character is replaced with another from the same alphabet, so words stay pronounceable.
ALPHABETS = (
    "0123456789",
    "aeiou",
    "bcdfghjklmnpqrstvwxyz",
    "àáâäèéêëìíîïòóôöùúûü",
    "ãåæõøœýāăąēėęěīőūůű",
    "çñćčďđğłńňřśşšťźżž",
    "аеиоуыэюя",
    "бвгджзклмнпрстфхцчшщ",
    "αεηιουω",
    "άέήίόύώ",
    "βγδζθκλμνξπρστφχψ",
)


@cache
def letter_ranges() -> list[range]:
    """Return code point ranges of eight or more lowercase or caseless letters not in ``ALPHABETS``."""
    known_chars = set("".join(ALPHABETS))

    def get_script(code_point: int) -> str | None:
        letter = chr(code_point)
        if (
            letter.isalpha()
            and letter == letter.upper().lower()
            and letter not in known_chars
        ):
            return unicodedata.name(letter, "").partition(" ")[0]
        return None

    runs = (list(run) for script, run in groupby(range(0x30000), get_script) if script)
    return [range(run[0], run[-1] + 1) for run in runs if len(run) >= 8]
