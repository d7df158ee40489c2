"""Fixed domain values the rules and features compare against."""

from __future__ import annotations

# The standard genre names (the 19 list genres) and the catch-all, in list order.
STANDARD_GENRES = (
    "Action", "Adventure", "Animation", "Comedy", "Crime", "Documentary", "Drama", "Family", "Fantasy",
    "History", "Horror", "Music", "Mystery", "Romance", "Science Fiction", "TV Movie", "Thriller", "War",
    "Western",
)
OTHER_GENRE = "Other"

# Phrases that mark a placeholder synopsis (matched inside the lower-cased text).
SYNOPSIS_PLACEHOLDERS = (
    "no overview found", "plot unknown", "synopsis unavailable", "description not available", "coming soon",
    "plot summary", "lorem ipsum", "placeholder text", "to be announced", "tba", "synopsis pending",
    "overview missing",
)

# Inflation factor by year: amounts are multiplied by the factor of the nearest listed year.
INFLATION_FACTORS = {
    1970: 6.87, 1975: 4.86, 1980: 3.16, 1985: 2.45, 1990: 2.02, 1995: 1.71, 2000: 1.48, 2005: 1.34,
    2010: 1.21, 2015: 1.09, 2020: 1.00, 2021: 0.96, 2022: 0.89, 2023: 0.84, 2024: 0.81,
}

# Expected runtime range in minutes by genre: (lowest, highest).
GENRE_RUNTIME_RANGES = {
    "Documentary": (60, 150), "Animation": (70, 120), "Comedy": (80, 120), "Horror": (80, 110),
    "Action": (90, 150), "Drama": (90, 180), "Thriller": (90, 140), "Romance": (85, 130),
    "Science Fiction": (100, 180), "Fantasy": (100, 180), "Adventure": (100, 160), "War": (110, 200),
    "History": (110, 200), "Crime": (95, 160), "Mystery": (90, 140), "Western": (90, 150),
    "Family": (80, 110), "Music": (90, 140),
}

# Jobs that mark a crew member's department (first department whose job name is contained in the job).
DEPARTMENT_JOBS = (
    ("Directing", ("Director", "Assistant Director")),
    ("Writing", ("Writer", "Screenplay", "Story")),
    ("Production", ("Producer", "Executive Producer", "Co-Producer")),
    ("Camera", ("Cinematographer", "Director of Photography")),
    ("Editing", ("Editor", "Film Editor")),
    ("Sound", ("Composer", "Music", "Sound Designer")),
)

# Crew jobs every record is expected to credit.
ESSENTIAL_JOBS = ("Director", "Producer", "Writer")

# Genre values that mean "no real genre".
PLACEHOLDER_GENRES = ("unknown", "other", "none")

# Severity weights of the per-record quality score.
SEVERITY_PENALTY = {"info": 0.1, "warning": 0.3, "error": 0.7, "critical": 1.0}

# Integer gender codes of the film-metadata service.
GENDER_CODES = {0: "unknown", 1: "female", 2: "male", 3: "non-binary"}

# Older record contract: allowed genres (the standard ones without "TV Movie", plus the catch-all).
V10_GENRES = (
    "Action", "Adventure", "Animation", "Comedy", "Crime", "Documentary", "Drama", "Family", "Fantasy",
    "History", "Horror", "Music", "Mystery", "Romance", "Science Fiction", "Thriller", "War", "Western", "Other",
)

# Older record contract: allowed language codes.
V10_LANGUAGES = (
    "en", "es", "fr", "de", "it", "ja", "ko", "zh", "pt", "ru", "ar", "pl", "ms", "tl", "sr", "fa", "te", "ml",
    "no", "hu", "cs", "hi", "tr", "ta", "other",
)

# Older record contract: allowed person roles and genders.
V10_ROLES = ("actor", "director", "writer", "producer", "composer", "cinematographer", "editor")
V10_GENDERS = ("male", "female", "non-binary", "other", "unknown")

# Current record contract: allowed language codes (anything else maps to "other").
V11_LANGUAGES = (
    "en", "es", "fr", "de", "it", "ja", "ko", "zh", "pt", "ru", "ar", "hi", "th", "nl", "sv", "no", "da", "fi",
    "pl", "tr", "hu", "cs", "sk", "ms", "tl", "sr", "fa", "te", "ml", "ta", "other",
)

# Current record contract: content ratings.
CONTENT_RATINGS = ("G", "PG", "PG-13", "R", "NC-17", "NR", "Unknown")

# Older record contract: role of a crew job (lower-cased); any other job counts as V10_OTHER_ROLE.
V10_JOB_ROLES = {
    "director": "director", "writer": "writer", "screenplay": "writer", "producer": "producer",
    "executive producer": "producer", "co-producer": "producer", "cinematographer": "cinematographer",
    "director of photography": "cinematographer", "editor": "editor", "film editor": "editor",
    "music": "composer", "original music composer": "composer", "composer": "composer",
}
V10_OTHER_ROLE = "producer"

# Current record contract: job titles (title-cased) mapped to standard jobs.
JOB_TITLES = {
    "Director": "Director", "Writer": "Writer", "Screenplay": "Writer", "Producer": "Producer",
    "Executive Producer": "Producer", "Co-Producer": "Producer", "Cinematographer": "Cinematographer",
    "Director Of Photography": "Cinematographer", "Editor": "Editor", "Film Editor": "Editor",
    "Music": "Composer", "Original Music Composer": "Composer", "Sound": "Sound",
    "Production Design": "Production Designer", "Art Director": "Art Director", "Costume Design": "Costume Designer",
}

# Current record contract: departments, and synonyms (title-cased) mapped onto them; others become "Crew".
DEPARTMENTS = (
    "Directing", "Writing", "Production", "Camera", "Editing", "Sound", "Art", "Costume & Make-Up",
    "Visual Effects", "Lighting", "Crew",
)
DEPARTMENT_SYNONYMS = {
    "Director": "Directing", "Writer": "Writing", "Cinematography": "Camera", "Photography": "Camera",
    "Music": "Sound", "Art Direction": "Art", "Costume": "Costume & Make-Up", "Makeup": "Costume & Make-Up",
    "VFX": "Visual Effects",
}

# Current record contract: placeholder titles and synopsis phrases that reject a record.
PLACEHOLDER_TITLES = ("untitled", "tbd", "tba", "unknown", "n/a")
V11_SYNOPSIS_PLACEHOLDERS = (
    "no overview found", "plot unknown", "synopsis unavailable", "description not available", "coming soon",
)
