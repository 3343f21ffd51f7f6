from macadam.llm.cli import main

main()
