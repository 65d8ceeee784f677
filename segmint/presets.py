"""Fixed business values of the retail segmentation workflow.

Every operator takes these as arguments; this module only holds the
defaults used by the jobs.
"""

from __future__ import annotations

# The ten lifetime spend categories of the customer extract, in table order.
SPEND_CATEGORIES = [
    "groceries",
    "electronics",
    "vegetables",
    "nonalcohol_drinks",
    "alcohol_drinks",
    "meat",
    "fish",
    "hygiene",
    "petfood",
    "videogames",
]
SPEND_COLUMNS = [f"lifetime_spend_{c}" for c in SPEND_CATEGORIES]

# Discrete customer columns: box plots and histograms leave them out,
# value counts describe them.
DISCRETE_COLUMNS = [
    "kids_home",
    "teens_home",
    "number_complaints",
    "distinct_stores_visited",
    "typical_hour",
]
VALUE_COUNT_COLUMNS = DISCRETE_COLUMNS + ["customer_gender"]

# Reference instants for derived ages and tenures.
AGE_REFERENCE_TIME = "2023-06-09 23:59:59"
LIFETIME_REFERENCE_YEAR = 2025

# Birth date formats accepted, after surrounding white space is removed.
BIRTHDATE_FORMATS = ["yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd"]

# Years of schooling per education title.
EDUCATION_YEARS = {
    "4th": 4,
    "6th": 6,
    "9th": 9,
    "Hs": 12,
    "Bsc": 15,
    "Msc": 17,
    "Phd": 20,
}

# Gender codes.
GENDER_CODES = {"male": 0, "female": 1}

# Education level imputed from age: (lowest age of the band, level),
# checked from the oldest band down; ages below every band get the last.
EDUCATION_AGE_BANDS = [(59, "4th"), (44, "6th"), (30, "9th")]
EDUCATION_YOUNGEST = "Hs"

# Upper caps: rows above any cap are set aside as outliers.
UPPER_CAPS = {
    "kids_home": 8,
    "teens_home": 3,
    "number_complaints": 3,
    "distinct_stores_visited": 8,
    "lifetime_total_distinct_products": 600,
    "customer_lifetime": 25,
    "lifetime_spend_groceries": 100000,
    "lifetime_spend_electronics": 17000,
    "lifetime_spend_vegetables": 2500,
    "lifetime_spend_nonalcohol_drinks": 1500,
    "lifetime_spend_alcohol_drinks": 2500,
    "lifetime_spend_meat": 2600,
    "lifetime_spend_fish": 3200,
    "lifetime_spend_hygiene": 2800,
    "lifetime_spend_videogames": 1600,
    "lifetime_spend_petfood": 900,
}

# Columns never used as clustering features by nearest-centroid assignment
# and the default profile exclusions.
LOCATION_AND_CARD = ["loyalty_card_number", "latitude", "longitude"]

# Default labelling run of the segment_labels table.
DEFAULT_RUN = "kmeans10"

# Label of the overall row in long-form profiles.
OVERALL_SEGMENT = "Database Average"
