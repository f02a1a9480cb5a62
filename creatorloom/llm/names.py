"""Rule-based recognition of person names among the capitalised words of a text.

Candidate *phrases*, or runs of capitalised words, are extracted first. Names within a phrase are
identified from titles, known given names, and each word's casing across the corpus: a mostly
lowercase word is a common word, and two adjacent words that are not common form a name.
"""

import re
from collections import Counter
from collections.abc import Iterator, Mapping
from typing import NamedTuple

FEMALE, MALE = "female", "male"
SURNAME, GIVEN_NAME = "surname", "given_name"
# A word's casing class in the corpus: mostly lowercase, capitalised mid-sentence, or neither.
COMMON = "common"
PROPER = "proper"
UNSURE = "unsure"

# Frequent given names in Latin, Cyrillic and Greek script that are not also common words.
GIVEN_NAMES = {
    **dict.fromkeys(
        "Alice Amelia Anna Barbara Camille Carmen Charlotte Claire Elena Elizabeth Emily Emma "
        "Fatima Hannah Isabel Jane Jennifer Jessica Julia Laura Linda Lucía Maria Marie Mary "
        "Olivia Patricia Priya Sarah Sofia Sophie Susan Ursula "
        "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна "
        "Γεωργία Ελένη Κατερίνα Μαρία Σοφία".split(),
        FEMALE,
    ),
    **dict.fromkeys(
        "Ahmed Andrew Antonio Carlos Charles Daniel David François George Hans Henry Jacques James "
        "Javier John José Joseph Juan Klaus Luis Matthew Michael Miguel Mohammed Oliver Paul Peter "
        "Pierre Richard Robert Stefan Thomas William "
        "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Сергей "
        "Γιάννης Γιώργος Δημήτρης Κώστας Νίκος".split(),
        MALE,
    ),
}
# Titles that precede a name, mapped to the gender they imply.
TITLES = {
    **dict.fromkeys("Frau Madame Miss Mme Mrs Ms Señora Sra".split(), FEMALE),
    **dict.fromkeys("Herr Monsieur Mr Señor Sr".split(), MALE),
    **dict.fromkeys("Dr Prof".split()),
}
# Particles allowed between the parts of a name.
PARTICLES = "(?:de l[ao]s?|v[ao]n(?: de[nr]?)?|della|del|d[aeiu]|dos|bint?|ibn|ter) |[ae]l-|d['’]"
# Articles and prepositions that precede things and places, but rarely people.
NON_PERSON_PREFIXES = frozenset(
    "a an dans en im in inside near the un una under une".split()
)
# Words that mark a phrase as the name of a thing or a place.
NON_PERSON_WORDS = frozenset(
    "Act Agency Airport Association Avenue Bank Center Centre City College Commons Company "
    "Corporation County Foundation Gmbh Group Hospital Hotel Inc Institute Island Lake Las Licence "
    "License Llc Los Ltd Mount Museum New Press River Road Saint San Santa School Street "
    "University".split()
)
# Words often capitalised next to a name but never part of it, even if corpus casing is ambiguous.
STOP_WORDS = frozenset(
    "After An And Are As Ask At But By Dear Der Die For From Had Has He Hello Her Hi His If In Is "
    "It Later Les My Not Of On Or Our Said She Thanks That The Then They This To Today Und Was We "
    "Were When With Yesterday You".split()
)

_UPPER = "".join(filter(str.isupper, map(chr, range(0x2000))))
_LETTER = r"[^\W\d_]"
CAPITALISED = re.compile(
    rf"[{_UPPER}](?<!\w.){_LETTER}*+(?:(?:-|['’](?=[{_UPPER}])){_LETTER}++)*+"
)
_MAX_UNKNOWN_NAME_PARTS = 4
_SENTENCE_BOUNDARY_CHARS = '.!?…:;\n"“«([*-–—'


class Phrase(NamedTuple):
    """A phrase and its counts in a text: total, sentence-initial, and after a non-person prefix."""

    phrase: str
    uses: int
    initial: int
    led: int


def split_phrase_words(phrase: str) -> list[str]:
    """Split a phrase into words, preserving case and dropping particles and initials."""
    return [word for word in CAPITALISED.findall(phrase) if len(word) > 1]


class NameRecognizer:
    """Extracts phrases and person names. ``given_names`` maps names to "female" or "male"."""

    def __init__(self, given_names: Mapping[str, str]):
        self._given = dict(given_names)
        titles = "|".join([*TITLES, *map(str.upper, TITLES)])
        abbreviation = rf"(?<!\w)(?:{titles}|[{_UPPER}])\. "
        leading_token = (
            rf"(?:{abbreviation}|{CAPITALISED.pattern} (?:{PARTICLES})?)(?=[{_UPPER}])"
        )
        self._phrase = re.compile(
            rf"(?=[{_UPPER}])(?:{leading_token})*+{CAPITALISED.pattern}"
        )
        known_words = "|".join(
            map(re.escape, [*self._given, *map(str.upper, self._given), *TITLES])
        )
        # Prefilter regex for Arrow, which rejects most texts without a phrase much faster.
        self.hint = rf"\p{{Lu}}[\pL'’-]* (?:{PARTICLES}|\p{{Lu}}\. )?\p{{Lu}}|{known_words}|{titles}"

    def phrases(self, text: str) -> list[Phrase]:
        """Return the distinct phrases that have multiple words or are a known given name."""
        counts = Counter()
        initial_counts = Counter()
        prefixed_counts = Counter()
        for match in self._phrase.finditer(text):
            if " " in match[0] or match[0].title() in self._given:
                left_context = text[max(match.start() - 12, 0) : match.start()].rstrip(
                    " \t"
                )
                counts[match[0]] += 1
                initial_counts[match[0]] += (
                    left_context[-1:] in _SENTENCE_BOUNDARY_CHARS
                )
                prefixed_counts[match[0]] += (
                    left_context.rpartition(" ")[2].lower() in NON_PERSON_PREFIXES
                )
        return [
            Phrase(phrase, count, initial_counts[phrase], prefixed_counts[phrase])
            for phrase, count in counts.items()
        ]

    def people(
        self, phrase: str, case_classes: Mapping[str, str], is_prefixed: bool
    ) -> Iterator[dict]:
        """Yield a mapping from title-cased name part to its type for each person in the phrase."""
        raw_words = split_phrase_words(phrase)
        words = [word.title() for word in raw_words]
        end = 0
        while (start := end) < len(words):
            while end < len(words) and words[end] in TITLES:
                end += 1
            titles, name_start = words[start:end], end
            while end < len(words) and self._goes_on(
                raw_words, name_start, end, bool(titles), case_classes
            ):
                end += 1
            adjacent_words = words[max(start - 1, 0) : start] + words[end : end + 1]
            parts = words[name_start:end]
            end = max(end, start + 1)
            if (
                not titles
                and name_start == 0
                and self._starts_by_chance(parts, case_classes)
            ):
                parts = parts[1:]
            if titles or not self._given.keys().isdisjoint(parts):
                yield self._kinds(titles, parts)
            elif 2 <= len(parts) == len(set(parts)) <= _MAX_UNKNOWN_NAME_PARTS:
                has_non_person_prefix = (
                    words[start - 1].lower() in NON_PERSON_PREFIXES
                    if start
                    else is_prefixed
                )
                if not has_non_person_prefix and NON_PERSON_WORDS.isdisjoint(
                    adjacent_words
                ):
                    yield self._kinds(titles, parts)

    def _goes_on(
        self,
        raw_words: list[str],
        name_start: int,
        index: int,
        has_title: bool,
        case_classes: Mapping[str, str],
    ) -> bool:
        """Return whether the word at ``index`` belongs to the name beginning at ``name_start``."""
        word = raw_words[index].title()
        previous = raw_words[index - 1].title() if index > name_start else None
        if word in TITLES or word in STOP_WORDS or word in NON_PERSON_WORDS:
            return False
        if word in self._given:
            return index - name_start < 2 or previous in self._given
        is_common = case_classes.get(word) == COMMON
        expects_name = previous in self._given or has_title and index - name_start < 2
        if raw_words[index].isupper():
            # All-caps words carry no casing signal.
            return expects_name and not is_common
        next_word = "".join(raw_words[index + 1 : index + 2]).title()
        is_last = not next_word or next_word in TITLES or next_word in self._given
        return not is_common or expects_name and (is_last or index == name_start)

    def _starts_by_chance(
        self, parts: list[str], case_classes: Mapping[str, str]
    ) -> bool:
        """Return whether the first word may be capitalised only because it starts a sentence."""
        if (
            len(parts) < 2
            or parts[0] in self._given
            or case_classes.get(parts[0]) == PROPER
        ):
            return False
        return len(parts) > 2 or parts[1] in self._given

    def _kinds(self, titles: list[str], parts: list[str]) -> dict[str, str]:
        genders = [*map(TITLES.get, titles), *map(self._given.get, parts)]
        default_type = next(
            (f"{gender}_name" for gender in genders if gender), GIVEN_NAME
        )
        part_types = dict.fromkeys(parts, default_type) | dict.fromkeys(
            parts[-1:], SURNAME
        )
        return part_types | {
            word: f"{self._given[word]}_name" for word in parts if word in self._given
        }
