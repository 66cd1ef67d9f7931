from tonnecast.cli import main
from tonnecast.llm import queries

if __name__ == "__main__":
    main(modules=[queries])
