"""Build chat-completion requests, one per row, for a model runner to send."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, replace, struct, to_json

from topicloom.operators.dialogue import get_latest_transcripts
from topicloom.operators.selection import (
    select_candidate_calls,
    filter_eligible_transcripts,
)
from topicloom.settings import (
    INITIAL_SEED,
    GROUP,
    LANGUAGE_PLACEHOLDER,
    TEMPERATURE,
    Phase,
    Selection,
)


class Prompt(NamedTuple):
    """The system prompt and target model for one phase."""

    phase: Phase
    system_text: str
    model_name: str

    @classmethod
    def of(cls, templates: DataFrame, phase: Phase) -> "Prompt":
        """Load the prompt from the template table, which must have exactly one row for the phase."""
        rows = templates.filter(col("phase") == phase.name).take(2)
        if len(rows) != 1:
            raise ValueError(
                f"prompt_templates must hold exactly one row for phase {phase.name!r}"
            )
        return cls(phase, rows[0].system_text, rows[0].model_name)

    def instruction(self) -> Column:
        """Render the system prompt with the row's ``lang``, except for grouping, whose lists mix languages."""
        text = lit(self.system_text)
        return (
            text
            if self.phase == GROUP
            else replace(text, lit(LANGUAGE_PLACEHOLDER), col("lang"))
        )

    def body(self, seed: Column | int = INITIAL_SEED) -> Column:
        """Build the JSON request body for the row's ``user_text``."""

        def build_message(role: str, content: Column) -> Column:
            return struct(lit(role).alias("role"), content.alias("content"))

        return to_json(
            struct(
                array(
                    build_message("system", self.instruction()),
                    build_message("user", col("user_text")),
                ).alias("messages"),
                lit(self.model_name).alias("model"),
                lit(TEMPERATURE).alias("temperature"),
                lit(seed).alias("seed"),
                lit(self.phase.max_tokens).alias("max_tokens"),
            )
        )


def build_requests(
    prompt_inputs: DataFrame, prompt: Prompt, *keep_columns: str
) -> DataFrame:
    """Return ``keep_columns``, both messages and the request body for each row. Requires a ``user_text`` column."""
    return prompt_inputs.select(
        *keep_columns,
        prompt.instruction().alias("system_text"),
        "user_text",
        prompt.body().alias("body"),
    )


def build_call_prompt_inputs(
    headers: DataFrame, transcripts: DataFrame, selection: Selection
) -> DataFrame:
    """Return one row per selected call, with its language and its latest full transcript as ``user_text``."""
    latest_transcripts = get_latest_transcripts(
        filter_eligible_transcripts(transcripts, selection)
    )
    calls = latest_transcripts.join(
        select_candidate_calls(headers, transcripts, selection), "contact_id"
    )
    return calls.withColumnRenamed("transcript_masked", "user_text")
