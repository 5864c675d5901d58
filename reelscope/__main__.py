"""``python -m reelscope``: run a batch report job (see reelscope.plans.jobs)."""

from reelscope.plans.jobs import main

main()
