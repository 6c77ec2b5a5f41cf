"""Schema of the census income dataset that the saved models were trained on."""

# The columns in file order. The last one is the label.
COLUMNS = (
    "age",
    "workclass",
    "fnlwgt",
    "education",
    "educationnum",
    "maritalstatus",
    "occupation",
    "relationship",
    "race",
    "sex",
    "capitalgain",
    "capitalloss",
    "hoursperweek",
    "nativecountry",
    "income",
)
HEADER = ",".join(COLUMNS)
FEATURES, LABEL = COLUMNS[:-1], COLUMNS[-1]
NUMERIC_FEATURES = (
    "age",
    "fnlwgt",
    "educationnum",
    "capitalgain",
    "capitalloss",
    "hoursperweek",
)
TEXT_FEATURES = tuple(name for name in FEATURES if name not in NUMERIC_FEATURES)

# Placeholders for missing values in the source files.
UNKNOWN_MARKER = "?"
MISSING_MARKERS = (UNKNOWN_MARKER, "n/a")
