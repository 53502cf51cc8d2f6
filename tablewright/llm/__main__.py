from tablewright import cli
from tablewright.llm import jobs

if __name__ == "__main__":
    cli.main(offered_jobs=cli.get_module_jobs(jobs))
