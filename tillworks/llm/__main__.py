from tillworks.cli import main
from tillworks.jobs import discover_jobs
from tillworks.llm import queries

if __name__ == "__main__":
    main(jobs=discover_jobs(queries))
