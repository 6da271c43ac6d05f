"""The years and thresholds that define the literacy programme."""

from dataclasses import dataclass

from cartilha.schemas import MUNICIPAL, STATE_RUN


@dataclass(frozen=True)
class Programme:
    """Policy settings shared by all jobs, so that a new assessment cycle needs no code change.

    Attributes:
        base_year: The earlier of the two assessment years being compared.
        current_year: The later of the two assessment years being compared.
        stream_years: The assessment years ingested as streaming events.
        target_year: The year whose target the scorecards measure against.
        target_edition: The edition of the targets currently in effect.
        horizon: The year of the final target.
        cutoff: The minimum score for a student to be classified as literate.
        lowest_score: The minimum of the test's score scale.
        highest_score: The maximum of the test's score scale.
        risk_rate: Literacy rates below this percentage are flagged as at risk.
        public_networks: The networks aggregated into the public network.
    """

    base_year: int = 2023
    current_year: int = 2024
    stream_years: tuple[int, ...] = (2025, 2026)
    target_year: int = 2024
    target_edition: int = 2024
    horizon: int = 2030
    cutoff: float = 743.0
    lowest_score: float = 400.0
    highest_score: float = 950.0
    risk_rate: float = 50.0
    public_networks: tuple[str, ...] = (STATE_RUN, MUNICIPAL)

    def __post_init__(self) -> None:
        if self.base_year >= self.current_year:
            raise ValueError("base_year must come before current_year")
        if self.target_year >= self.horizon:
            raise ValueError("target_year must come before horizon")

    @property
    def years(self) -> tuple[int, int]:
        """The assessment years ingested in batch."""
        return self.base_year, self.current_year

    @property
    def target_years(self) -> range:
        """The years with a target, from `target_year` to `horizon` inclusive."""
        return range(self.target_year, self.horizon + 1)


DEFAULT_PROGRAMME = Programme()
