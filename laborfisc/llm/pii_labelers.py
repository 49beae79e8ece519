"""PII type definitions and the labeling functions that vote on their candidate spans.

Patterns use possessive quantifiers and match only at the start of a character run. They run in
linear time and cannot overflow the stack, however long a run of digits or letters is.
"""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Gazetteers, written as regex alternations.
TOP_LEVEL_DOMAINS = "com|org|net|edu|gov|info|io|br|de|es|fr|pt|uk"
CARD_ISSUERS = "4|5[1-5]|2[2-7]|3[04-8]|6011|65"
CALLING_CODES = "1|33|34|351|39|44|49|52|54|55|61|81|86|91"
IBAN_COUNTRIES = "AT|BE|BR|CH|DE|ES|FR|GB|IE|IT|NL|PL|PT|SE"
KEY_PREFIXES = "AIza|AKIA|ghp_|glpat-|sk-|sk_live_|xoxb-"
STREET_TYPES = "Avenue|Ave|Boulevard|Drive|Lane|Road|Street"
TITLES = "Mr|Mrs|Ms|Dr|Prof|Herr|Frau|Mme|Sr|Sra"
GIVEN_NAMES = (
    "Alice|Barbara|Carlos|Carmen|Claire|Daniel|David|Elizabeth|Emily|Emma|Francisco|Hans|James|Jane"
    "|Jennifer|John|João|José|Juan|Julia|Klaus|Laura|Linda|Lucas|Maria|Marie|Mary|Michael|Patricia"
    "|Paul|Pedro|Peter|Pierre|Robert|Sarah|Sophie|Susan|Thomas|Ursula|William"
)
SURNAMES = (
    "Bernard|Brown|Davis|Dubois|Fernández|Fischer|García|Garcia|Johnson|Jones|López|Martin|Miller"
    "|Müller|Oliveira|Rodríguez|Santos|Schmidt|Schneider|Silva|Smith|Souza|Taylor|Williams|Wilson"
)
INSTITUTIONS = (
    "Airport|Bank|College|Foundation|Hall|Hospital|Institute|Museum|Park|University"
)
# Keywords that typically precede a non-personal number or code.
NON_PII_KEYWORDS = (
    "version|build|release|section|isbn|doi|order|invoice|serial|sku|commit|checksum"
)

_NEVER_MATCH_PATTERN = "(?!)"


@dataclass(frozen=True)
class PiiType:
    """The candidate pattern for one PII type and the patterns used as supporting evidence."""

    name: str
    pattern: str
    # Prefilter: a literal every candidate contains (any digit if None). Other texts are skipped.
    marker: str | None
    usual_form: str
    known: str
    cues: str


# Valid candidates of the first four types are always accepted. The classifier decides the rest.
PII_TYPES = (
    PiiType(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        marker="@",
        usual_form=r"^[^@]{1,64}@.*\.[A-Za-z]{2,}$",
        known=rf"(?i)\.(?:{TOP_LEVEL_DOMAINS})$",
        cues="e-?mail|mailto|contact|write|correo|courriel",
    ),
    PiiType(
        "ip",
        r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        marker=None,
        usual_form=r"^(?:(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)(?:\.|$)){4}$",
        known=r"^(?:10|192\.168|172\.(?:1[6-9]|2\d|3[01]))\.",
        cues="ip|host|server|client|address",
    ),
    PiiType(
        "card",
        r"[0-9](?:[\x20-]?[0-9]){12,}+",
        marker=None,
        usual_form=r"^(?:\d{15,16}|\d{4}([ -])\d{4}\1\d{4}\1\d{4}|\d{4}([ -])\d{6}\2\d{5})$",
        known=rf"^(?=.{{13,19}}$)(?:{CARD_ISSUERS})",
        cues="card|visa|mastercard|amex|credit|debit|karte|carte|tarjeta",
    ),
    PiiType(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        marker="+",
        usual_form=r"^\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{3,4}){2}$",
        known=rf"^(?=.{{9,20}}$)\+(?:{CALLING_CODES})",
        cues="phone|tel|telephone|call|mobile|fax|telefon",
    ),
    PiiType(
        "tel",
        r"(?<![0-9])(?:\([0-9]{2,4}\) ?|[0-9]{3,4}[ .-])[0-9]{3,5}[ .-][0-9]{4}(?![.-]?[0-9])",
        marker=None,
        usual_form=r"^(?:\(\d{2,3}\) ?\d{3,5}-|\d{3}([.-])\d{3}\1)\d{4}$",
        known=_NEVER_MATCH_PATTERN,
        cues="phone|tel|telephone|call|mobile|fax|telefon",
    ),
    # Catches a card number that the card pattern merges with an adjacent number into one long run.
    PiiType(
        "account",
        r"(?<![0-9])[0-9]{14,19}+(?![0-9])",
        marker=None,
        usual_form=r"^\d{15,16}$",
        known=_NEVER_MATCH_PATTERN,
        cues="card|account|visa|mastercard|amex|konto|compte|cuenta",
    ),
    PiiType(
        "taxid",
        r"(?<![0-9])[0-9]{3}(?:-[0-9]{2}-[0-9]{4}|\.[0-9]{3}\.[0-9]{3}-[0-9]{2})(?![0-9])",
        marker=None,
        usual_form=r"^(?:(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)|\d{3}\.)",
        known=_NEVER_MATCH_PATTERN,
        cues="ssn|social security|cpf|tax id|taxpayer",
    ),
    PiiType(
        "iban",
        r"[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}+(?: ?[0-9]{1,3})?",
        marker=None,
        usual_form=r"\d{4} ?\d{1,4}$",
        known=rf"^(?:{IBAN_COUNTRIES})",
        cues="iban|account|bank|konto|compte|cuenta",
    ),
    PiiType(
        "secret",
        r"(?<![\w-])(?=[A-Za-z_-]*+[0-9])(?=[0-9_-]*+[A-Za-z])[\w-]{20,}+",
        marker=None,
        usual_form=r"^(?:\p{XDigit}{32,64}|[A-Z0-9]{20}|[a-z]+[_-](?:[a-z]+_)?\p{Alnum}{20,})$",
        known=rf"^(?:{KEY_PREFIXES})",
        cues="token|key|apikey|secret|password|passwd|bearer",
    ),
    PiiType(
        "person",
        rf"(?=[A-Z])(?<!\p{{L}})(?:(?:{GIVEN_NAMES}) |(?<=\b(?:{TITLES})\.? ))"
        r"\p{Lu}\p{Ll}++(?: \p{Lu}\p{Ll}++)?",
        marker=" ",
        usual_form=_NEVER_MATCH_PATTERN,
        known=rf"(?:^| )(?:{SURNAMES})(?: |$)",
        cues=f"{TITLES}|name|dear|signed|contact|patient|regards",
    ),
    PiiType(
        "address",
        rf"(?<![0-9])[0-9]{{1,5}}+ (?:\p{{Lu}}\p{{Ll}}++ ){{1,3}}(?:{STREET_TYPES})\b",
        marker=None,
        usual_form=r"^[1-9]\d{0,3} \S+ \S+$",
        known=_NEVER_MATCH_PATTERN,
        cues="address|lives?|living|resides?|ship|deliver",
    ),
)
BASE_PII_TYPES = tuple(pii_type.name for pii_type in PII_TYPES[:4])


def is_valid(pii_type: Column, value: Column) -> Column:
    """Return whether a candidate passes its type's validation, or null if the type has none."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    n_digits = F.length(digits)
    octets_in_range = F.forall(
        F.split(value, r"\."),
        lambda octet: F.coalesce(octet.try_cast("int") <= 255, F.lit(False)),
    )
    is_card = F.when(n_digits.between(14, 19), _passes_luhn_check(digits)).otherwise(
        False
    )
    return (
        F.when(pii_type == "email", True)
        .when(pii_type == "ip", octets_in_range)
        .when(pii_type.isin("card", "account"), is_card)
        .when(pii_type == "phone", n_digits.between(10, 15))
    )


def apply_labeling_functions(
    pii_type: Column,
    value: Column,
    valid: Column,
    left_context: Column,
    right_context: Column,
) -> dict:
    """Return each labeling function's vote on a candidate: 1 (PII), -1 (not PII) or 0 (abstain)."""

    def vote(
        positive: Column | bool = False, negative: Column | bool = False
    ) -> Column:
        return F.when(F.lit(negative), -1).when(F.lit(positive), 1).otherwise(0)

    def matches_type_pattern(text: Column, patterns: list[str]) -> Column:
        cases = zip(PII_TYPES, patterns)
        return F.coalesce(
            *(
                F.when(pii_type == spec.name, text.rlike(pattern))
                for spec, pattern in cases
            )
        )

    def build_cue_pattern(cues: str) -> str:
        return rf"(?i)(?<!\p{{L}})(?:{cues})(?:\P{{L}}++\p{{L}}++){{0,2}}\P{{L}}*+$"

    placeholder_pattern = (
        r"(?i)^\W*+(\w)(?:\W|\1)*+$|x{6}|^(?:19|20)\d\d-[01]\d-[0-3]\d"
    )
    # Any 16 digits look like a card number, so ignore a format match if validation failed.
    well_formed = matches_type_pattern(
        value, [spec.usual_form for spec in PII_TYPES]
    ) & ~valid.eqNullSafe(False)
    return {
        "regex_form": vote(well_formed),
        "regex_check": vote(valid, negative=~valid),
        "regex_placeholder": vote(negative=value.rlike(placeholder_pattern)),
        "gazetteer": vote(
            matches_type_pattern(value, [spec.known for spec in PII_TYPES]),
            negative=(pii_type == "person") & value.rlike(rf" (?:{INSTITUTIONS})$"),
        ),
        "context_cue": vote(
            matches_type_pattern(
                left_context, [build_cue_pattern(spec.cues) for spec in PII_TYPES]
            )
        ),
        "context_impersonal": vote(
            negative=left_context.rlike(build_cue_pattern(NON_PII_KEYWORDS))
        ),
        "context_glued": vote(
            negative=left_context.rlike(r"[\p{L}\d/]\z")
            | right_context.rlike(r"^[\p{L}\d]")
        ),
    }


def extract_shape_features(value: Column, left_context: Column) -> dict:
    """Return the named binary features that the classifier uses alongside the votes and PII type."""
    features = {
        "is_long": F.length(value) > 80,
        "is_grouped": value.rlike("[ -]"),
        "is_assigned": left_context.rlike(r"""[:=]\s*["']?\z"""),
    }
    return {name: feature.cast("int") for name, feature in features.items()}


def _passes_luhn_check(digits: Column) -> Column:
    def to_luhn_value(digit: Column, position: Column) -> Column:
        doubled = F.translate(digit, "0123456789", "0246813579")
        return F.when(position % 2 == 1, doubled).otherwise(digit).cast("int")

    luhn_values = F.transform(
        F.regexp_extract_all(F.reverse(digits), F.lit("[0-9]"), 0), to_luhn_value
    )
    return F.aggregate(luhn_values, F.lit(0), lambda acc, x: acc + x) % 10 == 0
