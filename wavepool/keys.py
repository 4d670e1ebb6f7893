"""Key columns for the entities in a survey archive."""

WAVE_KEY = ("archive_id",)
VARIABLE_KEY = ("archive_id", "var_name")
CODE_KEY = ("archive_id", "var_name", "value_code")
MAPPING_KEY = (*CODE_KEY, "target_var")
RESPONDENT_KEY = ("archive_id", "caseid")

# A cell is one country's sample in one archive wave or in one month of the ongoing survey.
CELL_KEY = ("archive_id", "country")
MONTHLY_CELL_KEY = ("survey_round", "country")
