from recordflow.llm.cli import main

main()
