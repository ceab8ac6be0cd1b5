"""The corpus plans on the command line: ``python -m demandcast.llm <plan> --data DIR [--save DIR]``."""

from demandcast import cli
from demandcast.llm.plans import PLANS

if __name__ == "__main__":
    cli.main(plans={plan.__name__: plan for plan in PLANS})
