from touchline.cli import discover_jobs, main
from touchline.llm import jobs

if __name__ == "__main__":
    main(jobs=discover_jobs([jobs], "tables_dir") | discover_jobs([jobs], "data_dir"))
