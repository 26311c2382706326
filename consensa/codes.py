"""Reference code lists shared by all jobs."""

# Names of the vocabulary's code systems.
ETHNICITY_SYSTEM = "reported_ethnicity_code"
SOURCE_SYSTEM = "source"
GROUP_SYSTEM = "group"
PROGRAMME_SYSTEM = "programme"
ANCESTRY_SYSTEM = "ancestry"

# Codes for a specific ethnic category, most prevalent first (2011 census of England and Wales).
USABLE_CODES = (
    "A",
    "C",
    "H",
    "J",
    "N",
    "L",
    "M",
    "B",
    "K",
    "D",
    "R",
    "F",
    "G",
    "P",
    "E",
)
# The catch-all category, which hospitals overuse.
OTHER_CODE = "S"
# Codes for an unknown or unstated ethnicity, and the canonical code they map to in results.
UNKNOWN_CODES = ("99", "X", "Z")
NOT_KNOWN_CODE = "99"
# The one-digit scheme that the letter codes replaced.
LEGACY_CODES = ("0", "1", "2", "3", "4", "5", "6", "7", "8", "9")

# Populations for which the laboratory predicts a proportion.
ANCESTRIES = ("african", "south_asian", "east_asian", "european", "american")

# The NHS ethnic categories: code, label and super-category.
STANDARD_CATEGORIES = (
    ("99", "Not Known", None),
    ("A", "White: British", "White"),
    ("B", "White: Irish", "White"),
    ("C", "White: Any other White background", "White"),
    ("D", "Mixed: White and Black Caribbean", "Mixed"),
    ("E", "Mixed: White and Black African", "Mixed"),
    ("F", "Mixed: White and Asian", "Mixed"),
    ("G", "Mixed: Any other mixed background", "Mixed"),
    ("H", "Asian or Asian British: Indian", "Asian"),
    ("J", "Asian or Asian British: Pakistani", "Asian"),
    ("K", "Asian or Asian British: Bangladeshi", "Asian"),
    ("L", "Asian or Asian British: Any other Asian background", "Asian"),
    ("M", "Black or Black British: Caribbean", "Black"),
    ("N", "Black or Black British: African", "Black"),
    ("P", "Black or Black British: Any other Black background", "Black"),
    ("R", "Other Ethnic Groups: Chinese", "Other"),
    ("S", "Other Ethnic Groups: Any other ethnic group", "Other"),
    ("X", "Not Known", None),
    ("Z", "Not Stated", None),
)

# The sources, group and programme seeded into a new store: code, code system and description.
STANDARD_CONCEPTS = (
    ("dams", SOURCE_SYSTEM, "DAMS database"),
    ("hes_apc", SOURCE_SYSTEM, "HES APC database"),
    ("hes_op", SOURCE_SYSTEM, "HES OP database"),
    ("hes_ae", SOURCE_SYSTEM, "HES AE database"),
    ("100k_ca", GROUP_SYSTEM, "100k Cancer participant group"),
    ("100k", PROGRAMME_SYSTEM, "100k programme"),
)
