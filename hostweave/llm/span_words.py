"""Gazetteers and context word lists used by the PII span labelers. All entries are lowercase."""


def _to_word_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Common given names in English, German, French and Spanish.
GIVEN_NAMES = _to_word_set("""
    alice amanda andreas andrew angela anna antonio barbara brian carlos carmen catherine charles christopher claire
    daniel david elena elizabeth emily emma francisco françois george hans helen isabel isabelle jacques james jane
    javier jean jennifer jessica john josé joseph juan julia jürgen karen katharina kevin klaus laura linda lisa lucía
    luis manuel margaret maria maría marie mary matthew michael michel miguel monika nancy nathalie nicolas olivia
    patricia paul pedro peter philippe pierre richard robert sabine sarah sophie stefan steven susan thomas ursula
    william wolfgang
""")

# Words that, when capitalised, indicate the name of an organisation, a place or a document.
NON_PERSON_WORDS = _to_word_set("""
    agreement and association bank church city college commons company corporation council county department east
    foundation general group hospital inc institute international island kingdom lake licence license ltd museum
    national new north of park policy project public republic river saint san school service software south states
    street the union united university version west
""")

# Common top-level domains.
MAIL_DOMAINS = _to_word_set("com de edu es fr gov io net org uk")

# Card number prefixes of the major card networks.
CARD_PREFIXES = (
    "34",
    "35",
    "37",
    "4",
    "51",
    "52",
    "53",
    "54",
    "55",
    "6011",
    "62",
    "65",
)

# The calling codes of large countries.
CALLING_CODES = (
    "+1",
    "+33",
    "+34",
    "+39",
    "+44",
    "+49",
    "+52",
    "+55",
    "+61",
    "+7",
    "+81",
    "+86",
    "+91",
)

# IP prefixes that never identify a person: unspecified, private, loopback, link-local and subnet masks.
LOCAL_IP_PREFIXES = ("0.", "10.", "127.", "169.254.", "192.168.", "255.", "fe80:")

# IBAN length by country code.
IBAN_LENGTHS = {
    "at": 20,
    "be": 16,
    "ch": 21,
    "de": 22,
    "es": 24,
    "fr": 27,
    "gb": 22,
    "it": 27,
    "nl": 18,
}

# API key prefixes used by well-known services.
API_KEY_PREFIXES = (
    "aiza",
    "akia",
    "ghp_",
    "glpat-",
    "sk-",
    "sk_live_",
    "xoxb-",
    "xoxp-",
)

# Street name suffixes.
STREET_TYPES = _to_word_set(
    "ave avenue blvd boulevard court drive lane place rd road square st street terrace way"
)

# Preceding words that suggest a span is PII, by kind.
CONTEXT_WORDS = {
    "email": _to_word_set("contact correo courriel email mail reach write"),
    "ip": _to_word_set("address client host ip login"),
    "card": _to_word_set(
        "amex card carte credit debit kreditkarte mastercard tarjeta visa"
    ),
    "phone": _to_word_set("call cell fax mobile phone tel telefon teléfono téléphone"),
    "ssn": _to_word_set("security social ssn"),
    "iban": _to_word_set("account compte cuenta iban konto transfer"),
    "secret": _to_word_set("apikey bearer key passwd password secret token"),
    "address": _to_word_set("address deliver lives resides ship"),
    "name": _to_word_set(
        "dear dr frau herr madame monsieur mr mrs ms name patient prof señor señora"
    ),
}

# Preceding words that suggest a span is a non-personal identifier or name.
NEGATIVE_CONTEXT_WORDS = _to_word_set("""
    build chapter checksum commit digest doi hash invoice isbn md5 model order part release revision serial sha sha1
    sha256 sku tracking version
""")
