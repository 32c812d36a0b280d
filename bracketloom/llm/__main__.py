from bracketloom.llm.cli import main

main()
