from macadam.cli import main

main()
