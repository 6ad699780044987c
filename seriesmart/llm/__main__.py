from seriesmart.cli import main
from seriesmart.llm.jobs import JOBS

main(commands=JOBS)
