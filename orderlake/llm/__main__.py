from orderlake.llm.cli import main

main()
